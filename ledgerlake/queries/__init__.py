"""Predefined queries over a directory of extracts. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that writes tables uses its own temporary warehouse and reads the results back. Each topic module
has DuckDB SQL alongside it, which the tests use as an independent reference implementation.
"""
