"""Predefined queries over a directory of shop tables: ``query(spark, data_dir) -> DataFrame``.

Queries use the shop's default settings and return timestamps as epoch seconds. A query that wraps
a job runs it on all data in the directory and returns its main output table.

Where a query can be expressed in plain SQL, the equivalent DuckDB statement is defined next to it
as ``<NAME>_SQL``. It is the readable reference implementation that tests compare the query against.
"""
