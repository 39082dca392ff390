"""Test helpers for building inputs, comparing results and injecting job failures."""

import csv
import math
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import Warehouse
from tallyhouse.schema import FACT_SALES, RAW_TYPES
from tallyhouse.sources.dataset import TABLE_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(6,4)": pa.decimal128(6, 4),
}

# Synthetic defaults for a fully valid raw order line and a fact row.
DEFAULT_RAW_LINE = {
    "row_id": "1",
    "order_id": "O1",
    "order_date": "3/15/2015",
    "ship_date": "3/18/2015",
    "ship_mode": "Ground",
    "customer_id": "C1",
    "customer_name": "Ann",
    "segment": "Trade",
    "country": "Norland",
    "city": "Aby",
    "state": "Fell",
    "postal_code": "00501",
    "region": "West",
    "product_id": "P1",
    "category": "Garden",
    "sub_category": "Hoses",
    "product_name": "Hose",
    "sales": "10",
    "quantity": "1",
    "discount": "0",
    "profit": "2",
}
DEFAULT_FACT_ROW = {
    "order_id": "O1",
    "order_date": date(2022, 3, 15),
    "ship_date": date(2022, 3, 18),
    "customer_id": "C1",
    "product_id": "P1",
    "geography_id": 1,
    "sales": 10,
    "quantity": 1,
    "discount": 0,
    "profit": 2,
}


def line(row_id=1, **fields):
    return (
        DEFAULT_RAW_LINE | {"row_id": None if row_id is None else str(row_id)} | fields
    )


def create_arrow_table(rows, column_types):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, rows, column_types):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return spark.createDataFrame(create_arrow_table(rows, column_types))


def delivery(spark, *lines):
    """Create a batch of raw order lines, using the snapshot schema if they have a snapshot_no."""
    has_snapshot_no = lines and "snapshot_no" in lines[0]
    return create_dataframe(
        spark, lines, TABLE_TYPES["sales_snapshots"] if has_snapshot_no else RAW_TYPES
    )


def facts(spark, *overrides):
    """Create one fact row per dict of overrides to DEFAULT_FACT_ROW, with sequential row IDs."""
    rows = (
        DEFAULT_FACT_ROW | {"row_id": i} | fields for i, fields in enumerate(overrides)
    )
    return create_dataframe(spark, rows, FACT_SALES.types)


def read_parquet_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset's Parquet tables and return an Arrow table."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_column_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert that rows match the expected dicts in any order, with a tolerance for doubles only."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    exact_columns = [
        column.name for column in table.schema if column.type != pa.float64()
    ]

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [(row[name] is None, row[name]) for name in exact_columns],
        )

    actual_rows = table.to_pylist()
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(sort_rows(actual_rows), sort_rows(expected)):
        assert row.keys() == expected_row.keys()
        for name, value in row.items():
            if name in exact_columns or None in (value, expected_row[name]):
                assert value == expected_row[name], (name, row, expected_row)
            else:
                assert math.isclose(value, expected_row[name], abs_tol=1e-12), (
                    name,
                    row,
                    expected_row,
                )


def to_decimal(amount):
    return Decimal(str(amount))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_at(table, write=1, after=False):
    """Inject a failure just before or after the nth write to a table and expect the job to fail."""
    original_insert = Warehouse._insert
    write_counter = count(1)

    def insert_with_failure(self, target, *args, **kwargs):
        should_fail = target.name == table.name and next(write_counter) == write
        if after or not should_fail:
            original_insert(self, target, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Warehouse, "_insert", insert_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def reopen_warehouse(warehouse):
    """Reopen the warehouse root with no catalog entries to simulate a new session."""
    return Warehouse(warehouse.spark, warehouse.root, f"test_{uuid4().hex}_")


def list_data_files(warehouse, table):
    """Return the paths of a table's Parquet data files."""
    table_dir = Path(warehouse.root.removeprefix("file:"), table.layer, table.name)
    return set(table_dir.rglob("*.parquet"))


def create_export_folder(export_dir, *lines, encoding="utf-8"):
    """Create a directory containing one CSV export of the order lines and return its path."""
    export_dir.mkdir()
    with open(
        export_dir / "orders.csv", "w", encoding=encoding, newline=""
    ) as csv_file:
        csv.writer(csv_file).writerows([RAW_TYPES, *map(dict.values, lines)])
    return str(export_dir)


def collect_star_schema_rows(warehouse):
    """Collect the sorted rows of each table in the star schema."""
    return [collect_sorted_rows(table) for table in warehouse.star()]
