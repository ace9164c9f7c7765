"""Structured Streaming versions of the ingest, rule and scoring jobs."""
