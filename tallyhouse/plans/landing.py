"""Ingest CSV exports into the landing table, with all source columns stored as strings."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tallyhouse.operators import staging
from tallyhouse.plans.reporting import log, log_summary
from tallyhouse.plans.tables import FILE_LOG, LANDING, NON_STREAMING_BATCH_ID
from tallyhouse.plans.views import TYPED_VIEW, publish_typed_view
from tallyhouse.schema import STAGING
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_exports import (
    read_exports,
    scan_exports,
    find_skipped_files,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


class NothingLandedError(RuntimeError):
    """Raised when the exports contain no valid records to ingest."""


@dataclass(frozen=True)
class LandingReport:
    """Rejected files and profiling results to review before loading a delivery."""

    refused_files: DataFrame
    profile: dict[str, Any]
    measure_types: dict[str, str]
    preview: list[Row]


def land_exports(
    warehouse: Warehouse,
    input_dir: str,
    encoding: str = "UTF-8",
    require_records: bool = False,
) -> DataFrame:
    """Overwrite the landing table with the valid exports under ``input_dir`` and return it.

    Also overwrites the file log, which records rejected files and their reasons, and publishes
    the typed view. If ``require_records`` is set and there are no valid records, raises
    ``NothingLandedError`` without modifying any table.
    """
    spark = warehouse.spark
    batch_id = lit(NON_STREAMING_BATCH_ID)
    with Scratch(spark) as scratch:
        exports = read_exports(scan_exports(spark.read, input_dir), scratch, encoding)
        skipped_files = find_skipped_files(spark, input_dir)
        files = (
            exports.files
            if skipped_files is None
            else exports.files.unionByName(skipped_files)
        )
        if require_records and files.filter("landed_rows > 0").isEmpty():
            raise NothingLandedError(
                f"No records in {input_dir}; refused files: {_count_rejections(files)}"
            )
        run_concurrently(
            spark,
            lambda: warehouse.replace(
                LANDING, exports.records.withColumn("batch_id", batch_id)
            ),
            lambda: warehouse.replace(FILE_LOG, files.withColumn("batch_id", batch_id)),
            lambda: _warn_on_rejections(warehouse, files),
        )
    publish_typed_view(warehouse)
    return warehouse.read(LANDING)


def report_landing(warehouse: Warehouse) -> LandingReport:
    """Profile the landing table and log the results."""
    raw = warehouse.read(LANDING)
    typed = warehouse.view(TYPED_VIEW, STAGING)
    rejected_files = (
        warehouse.read(FILE_LOG).filter("NOT accepted").select("file_name", "reason")
    )
    results = run_concurrently(
        warehouse.spark,
        lambda: log_summary("Landed", staging.staging_profile(raw, typed)),
        lambda: log_summary("Typed view", staging.measure_types(typed)),
        staging.preview_raw(raw).collect,
    )
    report = LandingReport(rejected_files, *results)
    for row in report.preview:
        log.info("Sample line: %s", tuple(row))
    return report


def _count_rejections(files: DataFrame) -> dict[str, int]:
    return dict(files.filter("NOT accepted").groupBy("reason").count().collect())


def _warn_on_rejections(warehouse: Warehouse, files: DataFrame) -> None:
    if rejection_counts := _count_rejections(files):
        file_log = warehouse.name_in(FILE_LOG.layer, FILE_LOG.name)
        log.warning("Refused files: %s; %s names them", rejection_counts, file_log)
