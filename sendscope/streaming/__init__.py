"""Streaming jobs that update tables as sync batches and vendor deliveries land in a folder.

Rows can arrive days late and must not be dropped, so no job uses a watermark. Instead, every
result is built from min, max and set aggregates. This makes results independent of batching and
row order, and makes replaying a micro-batch after a restart idempotent. Per-send state is stored
in each job's tables, never in the streaming state store.

Each job takes an `output` folder for its tables and its checkpoint, and returns the started
`StreamingQuery`. Restarting a job with the same `output` resumes from that checkpoint.
"""
