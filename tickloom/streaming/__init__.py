"""Structured Streaming jobs that read Parquet files from landing folders.

Every job converges to the result of its batch counterpart, regardless of micro-batch boundaries or late-arriving
data. Checkpoints are stored in the warehouse, and micro-batch processing is idempotent.
"""
