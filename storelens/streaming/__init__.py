"""Structured Streaming jobs: the incremental feed load and alert streams.

Each job reads a folder of landed files as a stream, keeps its progress in a
checkpoint folder (so a restart resumes without loss or repeats) and writes
results with ``foreachBatch`` in an idempotent way: a batch replayed after a
failure rewrites the same partitions with the same content.
"""
