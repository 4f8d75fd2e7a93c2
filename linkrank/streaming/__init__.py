"""Streaming jobs over arriving dump lines."""
