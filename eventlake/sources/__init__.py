"""sources of the event lake."""
