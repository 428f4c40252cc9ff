"""Batch jobs that run on a directory of site tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job module has
a matching ``*_sql`` module with DuckDB reference queries that the tests compare results against.
"""
