"""Structured Streaming versions of the incremental loading jobs."""
