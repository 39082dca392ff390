"""Batch jobs that each run in a scratch warehouse and return results from the tables written."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import quality, screening
from tallyhouse.operators.dimensions import flatten
from tallyhouse.operators.joins import combine_summaries, union_by_name
from tallyhouse.plans import (
    adopt,
    backlog,
    build,
    calendar,
    corrections,
    landing,
    marts,
    refresh,
    repair,
    snapshot_series,
    views,
)
from tallyhouse.plans import full_load as rebuild
from tallyhouse.plans.delivery import Delivery
from tallyhouse.schema import (
    DIM_GEOGRAPHY,
    FACT_SALES,
    LINE_MEASURES,
    LINE_BASE_COLUMNS,
    GEOGRAPHY_COLUMNS,
)
from tallyhouse.sources.csv_exports import write_exports
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import Scratch, keep
from tallyhouse.sources.warehouse import Warehouse

# Dropped when one attribute per dimension is enough to show which row a fact references.
EXTRA_ATTRIBUTES = ["customer_name", "category", "sub_category", "geography_id"]


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports, reject malformed files, log a profile and return the landing table."""
    warehouse = Warehouse.scratch(spark)
    landed_df = landing.land_exports(
        warehouse, _materialize_exports(Dataset(spark, data_dir))
    )
    landing.report_landing(warehouse)
    return landed_df


def csv_to_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete warehouse from the CSV exports and return its monthly KPIs."""
    return build.build_warehouse(
        Warehouse.scratch(spark), _materialize_exports(Dataset(spark, data_dir))
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the incoming batch and return the denormalized facts."""
    warehouse = Warehouse.scratch(spark)
    rebuild.full_load(warehouse, Dataset(spark, data_dir).raw)
    return flatten(warehouse.star())


def full_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt strict full loads of two batches and return the status and totals after each."""
    return _run_strict_loads(Dataset(spark, data_dir), rebuild.full_load_all_or_nothing)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming batch incrementally and return the post-load check results."""
    data = Dataset(spark, data_dir)
    return refresh.incremental_load(adopt.create_working_copy(data), data.raw)


def incremental_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt strict incremental loads of two batches and return status and totals after each."""
    return _run_strict_loads(
        Dataset(spark, data_dir), refresh.incremental_load_all_or_nothing
    )


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the fact load, rerun the refresh twice and return the facts."""
    data = Dataset(spark, data_dir)
    interrupted = adopt.create_working_copy(data)
    with Scratch(spark) as scratch:
        batch = Delivery.parse(data.raw, interrupted.calendar, scratch)
        refresh.append_delivery(interrupted, batch, members_only=True)
        reopened = Warehouse(spark, interrupted.root, interrupted.prefix)
        refresh.append_delivery(reopened, batch)
        refresh.append_delivery(reopened, batch)
    return flatten(reopened.star()).drop(*EXTRA_ATTRIBUTES)


def csv_refresh_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the CSV exports and return load counts and a view-to-fact reconciliation."""
    data = Dataset(spark, data_dir)
    warehouse = adopt.create_working_copy(data)
    views.publish_views(warehouse)
    return build.refresh_warehouse(warehouse, _materialize_exports(data))


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar by a year, refresh, and query the previously published monthly view."""
    data = Dataset(spark, data_dir)
    warehouse = adopt.create_working_copy(data)
    views.publish_views(warehouse)
    calendar.extend_calendar(
        warehouse, date(warehouse.calendar.last_day.year + 1, 12, 31)
    )
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    refresh.incremental_load(reopened, data.raw)
    yoy_df = reopened.view(views.MONTHLY_YOY_VIEW)
    return yoy_df.select(
        "start_of_month", "sales", "profit", "orders", "customers", "sales_ly"
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots in order and return each quarantined line with its current load status."""
    data = Dataset(spark, data_dir)
    warehouse = adopt.create_working_copy(data)
    backlog.refresh_from_snapshots(warehouse, data.snapshots)
    columns = [
        "row_id",
        "order_id",
        "customer_id",
        "sales",
        "reason",
        "status",
        "loaded_snapshot",
    ]
    return backlog.quarantine_backlog(warehouse).selectExpr(
        "int(delivery_id) snapshot_no", *columns
    )


def repair_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dimension rows for orphan facts using the incoming batch and return the log."""
    data = Dataset(spark, data_dir)
    return repair.repair_orphan_facts(adopt.create_working_copy(data), data.raw)


def refresh_snapshot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each snapshot in order as an all-or-nothing load and return the load log."""
    data = Dataset(spark, data_dir)
    return snapshot_series.refresh_snapshot_series(
        adopt.create_working_copy(data), data.snapshots
    )


def refresh_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the monthly KPI table with new facts and return before and after values by month."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    marts.write_monthly_kpis(warehouse, data.facts)
    valid_df = screening.get_accepted_lines(
        screening.screen(data.raw, stored=data.star)
    )
    new_df = keep(
        valid_df.filter(screening.is_new_fact()).select(
            *LINE_BASE_COLUMNS, *LINE_MEASURES
        )
    )
    return marts.restate_months(warehouse, data.facts, new_df)


def upsert_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the fact table and return all facts with geography and version."""
    data = Dataset(spark, data_dir)
    warehouse = adopt.create_working_copy(data, [FACT_SALES, DIM_GEOGRAPHY])
    corrections.upsert_fact_corrections(warehouse, data.snapshots)
    return (
        warehouse.read(FACT_SALES)
        .join(warehouse.read(DIM_GEOGRAPHY), "geography_id", "left")
        .join(warehouse.read(corrections.FACT_VERSIONS), "row_id", "left")
        .fillna(False, ["inserted"])
        .select(
            *LINE_BASE_COLUMNS,
            *GEOGRAPHY_COLUMNS,
            *LINE_MEASURES,
            "snapshot_no",
            "inserted",
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of customer names and segments."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return corrections.write_customer_history(warehouse, data.snapshots, data.customers)


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by year and return it."""
    return marts.export_flat_sales(
        Warehouse.scratch(spark), Dataset(spark, data_dir).star
    )


def _run_strict_loads(
    data: Dataset, strict_load: Callable[[Warehouse, DataFrame], dict[str, int]]
) -> DataFrame:
    warehouse = adopt.create_working_copy(data)
    results = []
    for name in ("sales_raw", "sales_clean"):
        violations = strict_load(warehouse, data.read(name))
        star = warehouse.star()
        totals = combine_summaries(
            quality.member_counts(star), quality.post_load_totals(star.facts)
        )
        result_df = totals.drop("total_profit").select(
            lit(name).alias("delivery"),
            lit(not any(violations.values())).alias("loaded"),
            *(
                lit(count).cast("bigint").alias(rule)
                for rule, count in violations.items()
            ),
            "*",
        )
        results.append(keep(result_df))
    return union_by_name(*results)


def _materialize_exports(data: Dataset) -> str:
    """Write the dataset's CSV exports to a scratch directory and return its path."""
    export_dir = f"{Scratch(data.spark).folder}/exports"
    write_exports(data.export_lines, export_dir)
    return export_dir
