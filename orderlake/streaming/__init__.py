"""Structured Streaming jobs: ingest layers, windows, state and archives."""
