"""Queries that run the operators and jobs on a directory of Parquet tables, as functions of ``(spark, sf_dir)``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the
tests compare the two. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
