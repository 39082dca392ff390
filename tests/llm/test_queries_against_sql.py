"""Tests that corpus queries with a DuckDB SQL equivalent return the same schema and rows."""

import duckdb
import pytest

from tallyhouse.llm import queries, queries_sql
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    "nearest_embeddings",
    "repeated_passages",
    "near_duplicates",
    "deduplicated_lines",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_reference(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected.to_pylist())
