"""Tests for mid-batch failure recovery and dependencies between snapshots in a micro-batch."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.tables import FILE_LOG, LANDING, QUARANTINE
from tallyhouse.queries import streams
from tallyhouse.schema import (
    DIM_CUSTOMER,
    FACT_SALES,
    LINE_MEASURES,
    LINE_BASE_COLUMNS,
    GEOGRAPHY_COLUMNS,
    to_ddl,
)
from tallyhouse.sources.dataset import TABLE_TYPES
from tallyhouse.streaming import audits, landing, refresh, totals
from tests import by_hand
from tests.awkward import csv_record
from tests.support import (
    assert_same_rows,
    delivery,
    facts,
    create_dataframe,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    stop_at,
    collect_column_values,
)


class StreamSourceFolder:
    """A directory of Parquet files used as a streaming source in tests."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        folder.mkdir()

    def drop(self, df):
        pq.write_table(df.toArrow(), self.folder / f"{next(self.numbers)}.parquet")

    def run(self, job, warehouse, table_name):
        stream_df = self.spark.readStream.schema(
            to_ddl(TABLE_TYPES[table_name])
        ).parquet(str(self.folder))
        job(warehouse, stream_df).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceFolder(spark, tmp_path / "inbox")


def test_streamed_snapshots_match_python_reference(spark, data_dir):
    reference = by_hand.ReferenceWarehouse(data_dir)
    for _, records in by_hand.read_snapshots(data_dir):
        reference.load(reference.passing(records))
    expected = [
        {
            name: fact[name]
            for name in [
                "snapshot_no",
                *LINE_BASE_COLUMNS,
                *GEOGRAPHY_COLUMNS,
                *LINE_MEASURES,
            ]
        }
        | {
            "segment": reference.customers[fact["customer_id"]]["segment"],
            "product_name": reference.products[fact["product_id"]]["product_name"],
        }
        for fact in reference.facts.values()
        if "snapshot_no" in fact
    ]
    assert_same_rows(streams.stream_incremental_load(spark, data_dir), expected)


@pytest.mark.parametrize("after", [False, True], ids=["before_facts", "after_facts"])
def test_snapshot_batch_replay_preserves_validation_results(
    spark, warehouse, inbox, after
):
    rows = [
        # New customer A has conflicting attributes in snapshot 1. Snapshot 2 inserts A,
        # which must not retroactively make snapshot 1 valid.
        (1, 1, "A", "x"),
        (1, 2, "A", "y"),
        (2, 3, "A", "x"),
        # A now exists, so its conflict is ignored and row 4 loads. Duplicates of that
        # loaded row then pass validation and insert customer B.
        (3, 4, "A", "x"),
        (3, 5, "A", "y"),
        (4, 4, "B", "x"),
        (4, 4, "B", "x"),
        (5, 6, "B", "y"),
        (5, 7, "B", "z"),
    ]
    records = (
        line(row_id, snapshot_no=snapshot_no, customer_id=customer_id, segment=segment)
        for snapshot_no, row_id, customer_id, segment in rows
    )
    inbox.drop(delivery(spark, *records))
    with stop_at(FACT_SALES, after=after):
        inbox.run(refresh.load_snapshots, warehouse, "sales_snapshots")
    warehouse = reopen_warehouse(warehouse)
    inbox.run(refresh.load_snapshots, warehouse, "sales_snapshots")

    loaded_rows = collect_sorted_rows(
        refresh.read_streamed_facts(warehouse), "row_id", "snapshot_no", "segment"
    )
    assert loaded_rows == [
        (3, 2, "x"),
        (4, 3, "x"),
        (5, 3, "x"),
        (6, 5, "x"),
        (7, 5, "x"),
    ]
    assert warehouse.read(FACT_SALES).count() == 5
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "delivery_id", "reason") == [
        (1, "customer_conflict"),
        (1, "customer_conflict"),
    ]


@pytest.mark.parametrize("after", [False, True], ids=["before_write", "after_write"])
def test_replayed_facts_are_counted_once(spark, warehouse, inbox, after):
    inbox.drop(facts(spark, {}, {"product_id": "P2"}))
    inbox.run(totals.track_monthly_sales, warehouse, "stored_facts")
    inbox.drop(facts(spark, {}, {"order_id": "O2", "product_id": "P3"}))
    with stop_at(totals.MONTHLY_TOTALS, after=after):
        inbox.run(totals.track_monthly_sales, warehouse, "stored_facts")
    warehouse = reopen_warehouse(warehouse)
    inbox.run(totals.track_monthly_sales, warehouse, "stored_facts")
    monthly_totals_df = warehouse.read(totals.MONTHLY_TOTALS)
    assert collect_sorted_rows(
        monthly_totals_df, "sales", "orders", "customers", "products"
    ) == [(40, 2, 1, 3)]


def test_late_arriving_customer_has_complete_totals(spark, warehouse, inbox):
    inbox.drop(facts(spark, {}, {"order_id": "O2"}))
    inbox.run(totals.track_customer_sales, warehouse, "stored_facts")
    warehouse.append(
        DIM_CUSTOMER, create_dataframe(spark, [line()], DIM_CUSTOMER.types)
    )
    inbox.drop(facts(spark, {}))
    inbox.run(totals.track_customer_sales, warehouse, "stored_facts")
    customer_totals_df = warehouse.read(totals.CUSTOMER_TOTALS).filter("is_stored")
    assert collect_sorted_rows(
        customer_totals_df, "customer_name", "sales", "orders"
    ) == [("Ann", 30, 2)]


@pytest.mark.parametrize(
    ("job", "table", "figure"),
    [
        (audits.monitor_quality, audits.SNAPSHOT_QUALITY, "line_count"),
        (audits.track_repeated_ids, audits.REPEATED_IDS, "row_count"),
    ],
)
def test_replayed_records_are_audited_once(spark, warehouse, inbox, job, table, figure):
    inbox.drop(delivery(spark, line(7, snapshot_no=1), line("007", snapshot_no=1)))
    with stop_at(table, after=True):
        inbox.run(job, warehouse, "sales_snapshots")
    inbox.drop(delivery(spark, line(7, snapshot_no=1)))
    warehouse = reopen_warehouse(warehouse)
    inbox.run(job, warehouse, "sales_snapshots")
    assert collect_column_values(warehouse.read(table), figure) == [3]


def test_files_are_ingested_exactly_once_regardless_of_age(warehouse, inbox):
    csv_text = "header\n" + csv_record(line().values()) + "\n"
    (inbox.folder / "first.csv").write_text(csv_text)
    with stop_at(FILE_LOG):
        landing.start_landing_stream(warehouse, str(inbox.folder)).awaitTermination()

    # Add synthetic files: one truncated inside quotes, one with an old mtime, and one hidden.
    (inbox.folder / "broken.csv").write_text(csv_text + '"')
    (inbox.folder / "old.csv").write_text(csv_text)
    (inbox.folder / "_june.csv").write_text(csv_text)
    os.utime(inbox.folder / "old.csv", (10**9, 10**9))
    warehouse = reopen_warehouse(warehouse)
    landing.start_landing_stream(warehouse, str(inbox.folder)).awaitTermination()

    assert collect_column_values(warehouse.read(LANDING), "file_name") == [
        "first.csv",
        "old.csv",
    ]
    assert collect_sorted_rows(warehouse.read(FILE_LOG), "file_name", "reason") == [
        ("_june.csv", "hidden_name"),
        ("broken.csv", "unclosed_quote"),
        ("first.csv", None),
        ("old.csv", None),
    ]
