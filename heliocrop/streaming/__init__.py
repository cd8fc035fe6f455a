"""Structured Streaming versions of the ingest, rollups and monitors."""
