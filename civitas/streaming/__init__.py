"""Structured Streaming jobs that keep registry and corpus results current.

Every job reads arriving Parquet files from a source folder, keeps its progress (and any
aggregation state) in a checkpoint folder, and publishes to an output folder.  Restarting
a job with the same checkpoint resumes after the last committed batch: stateful counts
live in Spark's state store, and batch outputs are written to a folder per batch id, so a
replayed batch replaces its own output instead of adding to it.
"""
