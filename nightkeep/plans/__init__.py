"""Batch jobs: read tables, apply operators, publish and report.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that modify a table also take
``output_dir``, publish the new version there, then read it back and return it. Each ``*_sql``
module holds DuckDB reference queries for the corresponding jobs; the tests compare the results.
"""
