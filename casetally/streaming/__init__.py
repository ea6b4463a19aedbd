"""Structured Streaming jobs: case rows and uploaded files processed as they arrive.

Every job checkpoints its progress (and state) under a checkpoint location,
so it can be stopped and restarted at any point without losing or repeating
input. Sinks are either Spark's exactly-once file sink or a ``foreachBatch``
writer that overwrites one folder per micro-batch id, which makes a replayed
batch replace its own earlier, partial output.
"""
