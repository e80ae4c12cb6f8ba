"""Structured Streaming versions of the ingest, cleaning and room jobs."""
