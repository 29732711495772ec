"""Structured Streaming jobs: ingest, cleaning and per-snapshot gold."""
