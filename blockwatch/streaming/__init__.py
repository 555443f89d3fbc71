"""Incremental versions of the daily jobs, as checkpointed Structured Streaming queries.

Each stream reads newly landed Parquet files of one feed, keeps its state or output in tables
under a given folder, and can be stopped and restarted from its checkpoint without losing or
repeating a row. `run_until_caught_up` drains everything available and stops.
"""
