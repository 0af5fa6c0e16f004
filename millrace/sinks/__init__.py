"""Idempotent sinks that commit each batch atomically and ignore replayed batches.

Each write takes the `batch_id` of its source stream; a write without one is treated as the next batch.
Each sink has a single writer and is tied to the checkpoint directory that assigned its batch IDs.
"""
