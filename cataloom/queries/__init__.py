"""Predefined queries for every operator and job, as functions of ``(spark, location)``.

``location`` is a folder of Parquet tables: the ten catalog tables, ``content_files`` and
``document_requests``. Each function returns a flat DataFrame, with nested values as JSON strings.
Queries that run a job write to a new folder under ``spark.checkpoint.dir`` and return its output.

Constants ending in ``_SQL`` are independent reference implementations in DuckDB SQL over the same
tables. The tests compare the Spark and DuckDB results.
"""
