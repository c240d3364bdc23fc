"""Batch jobs and reports, one package per subject area.

A job is a function of `(spark, location)`, where `location` is a directory of tables or a warehouse. Each
package's `sql` module contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
