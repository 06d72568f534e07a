"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables declared in :mod:`tripcast.schemas`. Queries that run a job write
to a new directory under ``spark.checkpoint.dir``; call the job directly to set the output path.

The ``*_sql`` modules provide equivalent DuckDB SQL, used as reference implementations in tests.
"""
