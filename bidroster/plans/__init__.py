"""Predefined pipelines that run the library on a directory of marketplace tables.

Each plan is a function that takes `(spark, data_dir)` and returns a DataFrame. Plans that write tables or run streams
use scratch storage only and have no other side effects. Each module has a companion `*_sql` module with equivalent
DuckDB queries, which the tests use as the reference results.
"""
