"""Named queries over a warehouse folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data take an ``output`` folder. By default they use a temporary folder under
``spark.checkpoint.dir``, which is removed when the application ends. Each module ends with
equivalent DuckDB SQL, where the query can be expressed in it, and the tests compare the two.
"""
