"""Structured Streaming jobs over the tick and post topics."""
