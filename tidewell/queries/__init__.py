"""Built-in queries. Each takes a SparkSession and the folder of landed tables, and returns a DataFrame.

Queries call the library with the defaults in :mod:`tidewell.queries.settings`. Those that write output use
a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB reference queries, written
independently of the Spark code, that the tests use to compute expected results.
"""
