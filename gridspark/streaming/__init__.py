"""Incremental pipelines on Structured Streaming with idempotent, restartable writes."""
