"""Structured Streaming versions of the cleaning, parsing and per-movie and per-genre jobs."""
