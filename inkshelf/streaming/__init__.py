"""Streaming versions of the batch jobs that consume Parquet files as they arrive.

Rows can arrive days late and be duplicated any number of times, so no watermark could bound a state
store without data loss. State is kept in the stored tables instead, and every micro-batch is idempotent.
"""
