"""Streaming data quality audits of snapshot lines, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.quality import LINE_CLASSES, snapshot_quality
from tallyhouse.operators.staging import type_sales
from tallyhouse.schema import (
    BATCH_PARTITION,
    FACT_SALES,
    MONEY_TYPE,
    SEMANTIC,
    STAGING,
    TOTAL_TYPE,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start

QUALITY_METRIC_TYPES = {
    "line_count": "bigint",
    **{f"{name}_lines": "bigint" for name in LINE_CLASSES},
    "new_sales": TOTAL_TYPE,
}
SNAPSHOT_QUALITY = Table(
    SEMANTIC, "snapshot_quality", {"snapshot_no": "int", **QUALITY_METRIC_TYPES}
)
BATCH_QUALITY = Table(
    STAGING, "batch_quality", SNAPSHOT_QUALITY.types, partition=BATCH_PARTITION
)
REPEATED_IDS = Table(
    SEMANTIC,
    "repeated_row_ids",
    {
        "row_id": "bigint",
        "row_count": "bigint",
        "first_snapshot_no": "int",
        "last_snapshot_no": "int",
        "min_sales": MONEY_TYPE,
        "max_sales": MONEY_TYPE,
    },
    key="row_id",
    partition=BATCH_PARTITION,
    fold={},
)


def monitor_quality(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains counts of invalid, already loaded and new lines per snapshot.

    The metrics are additive, so each micro-batch writes its own and the table holds their sum.
    This needs no streaming state and lets Spark adapt the fact table join to each batch's size and
    skew.
    """

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = snapshot_quality(
            batch_df, warehouse.read(FACT_SALES), warehouse.calendar
        )
        warehouse.file_batch(BATCH_QUALITY, metrics_df, batch_id)
        by_snapshot = warehouse.read(BATCH_QUALITY).groupBy("snapshot_no")
        totals_df = by_snapshot.agg(
            *(F.sum(name).alias(name) for name in QUALITY_METRIC_TYPES)
        )
        warehouse.replace(SNAPSHOT_QUALITY, totals_df)

    return start(snapshots, warehouse, "quality", update_metrics, every)


def track_repeated_ids(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that records duplicate row IDs, regardless of how far apart they arrive."""
    typed_df = type_sales(snapshots, warehouse.calendar, keep=["snapshot_no"])
    id_stats_df = (
        typed_df.filter(col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(
            count("*").alias("row_count"),
            F.min("snapshot_no").alias("first_snapshot_no"),
            F.max("snapshot_no").alias("last_snapshot_no"),
            F.min("sales").alias("min_sales"),
            F.max("sales").alias("max_sales"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.file_batch(REPEATED_IDS, batch_df, batch_id)

    return start(
        id_stats_df.filter("row_count > 1"),
        warehouse,
        "repeated_ids",
        upsert_batch,
        every,
    )
