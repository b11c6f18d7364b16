"""Structured Streaming jobs over the feeds.

Each job reads records as a stream (a Kafka topic in production, or a landed
topic table replayed as a file stream), applies the same DataFrame transforms
as the batch jobs, keeps its progress in a checkpoint folder of its own, and
writes each micro-batch idempotently: a batch replayed after a failure
overwrites its own output instead of adding to it.
"""
