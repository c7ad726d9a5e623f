"""Structured Streaming jobs: Bronze ingest and live views over the Bronze stream."""
