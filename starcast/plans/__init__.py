"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write data also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the
query provides a reference implementation in DuckDB's dialect, and the tests check the query against it.
"""
