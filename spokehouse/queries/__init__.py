"""Predefined jobs and reports over a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains one
``NAME.parquet`` per input table (see :mod:`spokehouse.sources.inputs`) and is treated as read-only;
a query that needs a warehouse builds one in its own scratch folder.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use to
verify the query results.
"""
