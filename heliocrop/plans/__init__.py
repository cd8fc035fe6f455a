"""Composite dataflows: the transform, the extract (ingest) and the refresh."""
