"""Structured Streaming jobs: ingest, quarantine, de-duplication and serving."""
