"""Batch jobs.

Each job takes a Spark session and a ``source`` (a directory of Parquet tables or a JDBC URL)
and returns a DataFrame. Jobs that write data also take a ``target`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
