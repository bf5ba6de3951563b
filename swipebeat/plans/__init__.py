"""Named queries over a directory of raw Parquet tables, each a function of ``(spark, data_dir)``.

The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
