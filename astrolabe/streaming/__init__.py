"""Structured Streaming jobs with checkpoints and idempotent table sinks."""
