"""Predefined jobs over a warehouse directory of named Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the
same results in plain DuckDB SQL, as an independent check.
"""
