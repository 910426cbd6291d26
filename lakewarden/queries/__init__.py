"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that wrap a full job run it in a new scratch location and return its stored output. The
``*_sql`` modules provide equivalent DuckDB SQL, and the tests compare the results of the two.
"""
