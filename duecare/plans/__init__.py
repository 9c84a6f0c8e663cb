"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its result.

A plan only reads tables and passes them to the library's transformations. Plans that write output
accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module defines equivalent DuckDB queries, and the tests compare the two results.
"""
