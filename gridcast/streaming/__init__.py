"""Structured Streaming versions of the ingest, hourly weather and change-log jobs."""
