"""Structured Streaming versions of the lake and dimension jobs, using file sources."""
