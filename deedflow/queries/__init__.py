"""Predefined queries over a directory of input tables.

Each query takes a Spark session and the data directory. It reads the raw tables, builds what it
needs in a new directory under ``spark.checkpoint.dir``, and never modifies its input. The ``sql/``
directory holds equivalent DuckDB queries, and the tests compare the results of both.
"""
