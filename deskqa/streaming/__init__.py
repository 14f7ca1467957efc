"""Continuous versions of the ingest and reply-scoring jobs."""
