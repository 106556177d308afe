"""Predefined queries over a folder of raw Parquet tables.

Every query is a function of `(spark, folder)` that returns a DataFrame. Queries that write tables
do so in a new namespace in the shared folder, and never modify the input. Each module has a
matching `*_sql` module with equivalent DuckDB SQL, which the tests use as the reference.
"""
