"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the standard tables as ``<name>.parquet``; the README lists them. Queries
that run a job write to a new scratch directory under ``spark.checkpoint.dir``. To keep a job's
outputs, call it from ``demandlab.plans`` or ``demandlab.streaming`` with your own output directory.

The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
