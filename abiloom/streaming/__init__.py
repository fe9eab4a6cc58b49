"""Incremental Structured Streaming jobs. All resume on restart and are idempotent on replay."""
