"""sinks of the event lake."""
