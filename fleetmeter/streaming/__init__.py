"""Structured Streaming jobs over incoming trips and trip updates."""
