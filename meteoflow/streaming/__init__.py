"""Structured Streaming jobs: ingest and the windowed live views, emitted per closed window."""
