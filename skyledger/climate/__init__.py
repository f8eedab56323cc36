"""Per-location weather reports for climate summaries, farming, transport, events and tourism."""
