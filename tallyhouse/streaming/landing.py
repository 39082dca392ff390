"""Ingest CSV exports into the landing table as they arrive in a directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.tables import FILE_LOG, LANDING, NON_STREAMING_BATCH_ID
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_exports import (
    read_exports,
    scan_exports,
    find_skipped_files,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start


def start_landing_stream(
    warehouse: Warehouse,
    source_dir: str,
    encoding: str = "UTF-8",
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new export into the landing table exactly once, or log why it was rejected.

    Exports must appear atomically: write them elsewhere and move them in. Files that Spark skips
    are logged at startup and after each micro-batch.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            exports = read_exports(batch_df, scratch, encoding)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.file_batch(LANDING, exports.records, batch_id),
                lambda: warehouse.file_batch(FILE_LOG, exports.files, batch_id),
            )
        _log_skipped_files(warehouse, source_dir)

    _log_skipped_files(warehouse, source_dir)
    # Moved files keep their mtime, and by default Spark skips any a week older than the newest.
    stream_df = scan_exports(
        warehouse.spark.readStream.option("maxFileAge", "36500d"), source_dir
    )
    return start(stream_df, warehouse, "landing", ingest_batch, every)


def summarize_landed_files(warehouse: Warehouse) -> DataFrame:
    """Return each logged file with its row count and distinct order count in the landing table."""
    counts_df = (
        warehouse.read(LANDING)
        .groupBy("file_name")
        .agg(
            count("*").alias("landed_rows"), count_distinct("order_id").alias("orders")
        )
    )
    file_log_df = warehouse.read(FILE_LOG).select("file_name", "accepted")
    return file_log_df.join(counts_df, "file_name", "left").fillna(0)


def _log_skipped_files(warehouse: Warehouse, source_dir: str) -> None:
    if (skipped_df := find_skipped_files(warehouse.spark, source_dir)) is not None:
        unlogged_df = skipped_df.exceptAll(warehouse.read(FILE_LOG))
        warehouse.append(
            FILE_LOG, unlogged_df.withColumn("batch_id", lit(NON_STREAMING_BATCH_ID))
        )
