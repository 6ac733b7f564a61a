"""Batch jobs.

Each job takes a Spark session and a data directory and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A module's companion ``<module>_sql`` defines the equivalent queries in DuckDB SQL, and the tests
compare the results of both.
"""
