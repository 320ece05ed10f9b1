"""Incremental loaders on Structured Streaming (file sources, foreachBatch, checkpoints)."""
