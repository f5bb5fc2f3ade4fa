"""Structured Streaming jobs: keyed upserts and running aggregates with checkpointed progress."""
