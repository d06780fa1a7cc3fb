"""Structured Streaming jobs over an inbox of line tables. All resume from checkpoints with exactly-once semantics."""
