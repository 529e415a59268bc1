"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that wraps a job runs it against
a temporary store and returns its output; use ``python -m siloscope`` for output that must persist after
the session. Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL for the tests.
"""
