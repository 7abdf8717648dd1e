"""Structured Streaming jobs over landing folders of Parquet files.

Every sink is exactly-once: Spark's file sink where rows only append, and
otherwise ``foreachBatch`` writing into a folder named after the micro-batch
id, so a batch replayed after a stop overwrites its own earlier attempt.
Progress lives in the checkpoint folder the caller names.
"""
