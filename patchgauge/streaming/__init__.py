"""Structured Streaming jobs. None uses a watermark, because late data must never be dropped.

Each job stores its checkpoint alongside its tables and writes under the current batch ID. This makes writes
idempotent: a batch that is replayed after a restart overwrites its earlier attempt.
"""
