"""Structured Streaming jobs over activity files and their keyed update-log sinks."""
