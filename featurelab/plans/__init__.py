"""Predefined pipelines over a data directory containing the standard tables (see ``tables``).

Each plan takes a SparkSession and the data directory and returns a DataFrame. Plans that write files accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in
plain SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
