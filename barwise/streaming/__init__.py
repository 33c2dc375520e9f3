"""Structured Streaming jobs: keyed upserts, validation, the incremental feature refresh, log intake."""
