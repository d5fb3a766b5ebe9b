"""plans of the event lake."""
