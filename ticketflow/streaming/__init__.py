"""Structured Streaming jobs: ingest, enrichment, running aggregates and merges."""
