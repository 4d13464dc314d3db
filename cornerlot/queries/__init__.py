"""Predefined queries over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder contains ``<name>.parquet`` for each table in ``sources.tables.SCHEMAS``. Queries write
any output to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the same
results in plain DuckDB SQL and serve as independent reference implementations for the tests.
"""
