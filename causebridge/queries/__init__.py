"""Named queries over a directory of input tables, each a function taking ``(spark, data_dir)``.

Queries that write tables also take an ``out_dir``. For each query expressible in SQL, ``sql``
provides a DuckDB reference query whose results the tests compare with Spark's.
"""
