"""Predefined reports over a directory of Parquet tables. Each is a function that takes ``(spark, data_dir)``.

Where a result can be expressed in SQL, the function is followed by an equivalent ``*_SQL`` constant in the DuckDB
dialect, and the tests check that both return the same result.
"""
