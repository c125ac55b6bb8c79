"""Structured Streaming jobs that process Parquet files as they arrive in a folder.

Each job starts and returns a query, and has a companion reader for its current results.
Checkpoints are stored under ``out_dir``, so restarting with the same folder resumes the job
without losing or duplicating rows. Semantics match those of the batch operators.
"""
