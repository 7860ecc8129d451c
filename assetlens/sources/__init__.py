"""Readers with declared schemas, reloaded dimensions, ordered replays and sinks."""
