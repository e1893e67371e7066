"""Predefined queries. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

Queries that run a job use a new directory under ``spark.checkpoint.dir`` and return the job's output.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the results expressible in SQL.
"""
