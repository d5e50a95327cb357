"""Structured Streaming forms of the jobs: declared-schema stream reads, watermarks,
checkpointed sinks and idempotent per-batch merges."""
