"""Structured Streaming jobs over the run log and snapshot archive."""
