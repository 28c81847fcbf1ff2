"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir`` and never modify
``data_dir``. Queries expressible in plain SQL have an equivalent DuckDB statement alongside them.
"""
