"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains Parquet tables such as ``players.parquet``, described in the README. Queries that run a job
also take an ``output_dir`` for its output, which defaults to a new directory under ``spark.checkpoint.dir``.

Each query module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as the reference in tests.
"""
