"""Predefined queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

The directory is never modified. Queries that load or publish use their own scratch warehouse.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a test reference.
"""
