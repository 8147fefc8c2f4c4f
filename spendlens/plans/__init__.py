"""Batch jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take an ``output_dir``,
which defaults to a new folder under the session's shared checkpoint folder. The ``*_sql`` modules provide DuckDB SQL
reference implementations of the exact (non-approximate) jobs, and the tests compare the results of the two.
"""
