"""Structured Streaming jobs: ingest, key dedupe, live counts and page alerts."""
