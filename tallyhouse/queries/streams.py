"""Queries that replay a stored table through a streaming job in batches and return its output.

The job stops after each batch and resumes from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import adopt
from tallyhouse.queries.loads import EXTRA_ATTRIBUTES
from tallyhouse.schema import DIM_CUSTOMER
from tallyhouse.sources.csv_exports import write_exports
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.replay import (
    StreamReplayer,
    assign_batch_by_range,
    assign_batch_by_hash,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import audits, landing, refresh, totals

RUNNING_MEASURES = ["sales", "profit", "quantity", "avg_discount", "orders"]


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return each file's status, record and order counts."""
    warehouse = Warehouse.scratch(spark)
    replayer = StreamReplayer(
        Dataset(spark, data_dir).export_lines,
        assign_batch_by_hash("file_name"),
        write_exports,
    )
    for _ in replayer.arrivals():
        landing.start_landing_stream(warehouse, replayer.inbox).awaitTermination()
    return landing.summarize_landed_files(warehouse)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into a working copy of the warehouse and return the inserted facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = adopt.create_working_copy(dataset)
    replayer = StreamReplayer(
        dataset.snapshots, assign_batch_by_range(dataset.snapshots, "snapshot_no")
    )
    for _ in replayer.arrivals():
        refresh.load_snapshots(warehouse, replayer.stream()).awaitTermination()
    return refresh.read_streamed_facts(warehouse).drop(*EXTRA_ATTRIBUTES)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and return each one's final counts of invalid, existing and new lines."""
    dataset = Dataset(spark, data_dir)
    warehouse = adopt.open_in_place(dataset)
    replayer = StreamReplayer(
        dataset.snapshots, assign_batch_by_hash("snapshot_no", "row_id")
    )
    for _ in replayer.arrivals():
        audits.monitor_quality(warehouse, replayer.stream()).awaitTermination()
    return warehouse.read(audits.SNAPSHOT_QUALITY)


def stream_duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track duplicate row IDs in the snapshot stream and return the final audit table."""
    warehouse = Warehouse.scratch(spark)
    replayer = StreamReplayer(
        Dataset(spark, data_dir).snapshots,
        assign_batch_by_hash("snapshot_no", "row_id"),
    )
    for _ in replayer.arrivals():
        audits.track_repeated_ids(warehouse, replayer.stream()).awaitTermination()
    return warehouse.read(audits.REPEATED_IDS)


def stream_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly KPIs as facts arrive out of date order and return the final table."""
    warehouse = Warehouse.scratch(spark)
    replayer = StreamReplayer(
        Dataset(spark, data_dir).facts, assign_batch_by_hash("row_id")
    )
    for _ in replayer.arrivals():
        totals.track_monthly_sales(warehouse, replayer.stream()).awaitTermination()
    return warehouse.read(totals.MONTHLY_TOTALS).select(
        "start_of_month", *RUNNING_MEASURES, "customers", "products", "profit_margin"
    )


def stream_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-customer totals as facts arrive and return the final rows for stored customers."""
    dataset = Dataset(spark, data_dir)
    warehouse = adopt.open_in_place(dataset)
    replayer = StreamReplayer(dataset.facts, assign_batch_by_hash("row_id"))
    for _ in replayer.arrivals():
        totals.track_customer_sales(warehouse, replayer.stream()).awaitTermination()
    return (
        warehouse.read(totals.CUSTOMER_TOTALS)
        .filter("is_stored")
        .select(
            *DIM_CUSTOMER.columns,
            "line_count",
            *RUNNING_MEASURES,
            "first_order_date",
            "last_order_date",
            "profit_margin",
        )
    )
