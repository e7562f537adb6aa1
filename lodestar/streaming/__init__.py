"""Structured Streaming jobs: exactly-once ingest and running totals with checkpointed state."""
