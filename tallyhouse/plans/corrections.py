"""Apply the updates that an insert-only refresh skips: corrected lines and renamed customers."""

from pyspark.sql import DataFrame

from tallyhouse.operators import changes, dimensions
from tallyhouse.operators.screening import find_redelivered_facts, mark_stored
from tallyhouse.plans.refresh import plan_geography_inserts
from tallyhouse.schema import (
    BATCH_PARTITION,
    CURATED,
    DIM_GEOGRAPHY,
    FACT_SALES,
    Table,
    get_line_types,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

# Tracks each merged fact's source snapshot and whether a merge inserted it.
FACT_VERSIONS = Table(
    CURATED,
    "fact_versions",
    {"row_id": "bigint", "snapshot_no": "int", "inserted": "boolean"},
    key="row_id",
    partition=BATCH_PARTITION,
    fold={"snapshot_no": "max(snapshot_no)", "inserted": "any(inserted)"},
)
CUSTOMER_HISTORY = Table(
    CURATED,
    "customer_history",
    {
        "customer_id": "string",
        "version_no": "int",
        **get_line_types("customer_name", "segment"),
        "from_snapshot": "int",
        "to_snapshot": "int",
        "is_current": "boolean",
    },
)


def upsert_fact_corrections(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the latest version of each line in ``snapshots`` into the fact table.

    New geography rows and version records are written before the facts, so a rerun after a failure
    selects the same versions and completes the merge. Only months with changed rows are rewritten,
    and a snapshot older than a fact's recorded version never overwrites it.
    Customers and products are not inserted; run a refresh for those.
    """
    stored_versions = find_redelivered_facts(warehouse.read(FACT_VERSIONS), snapshots)
    with Scratch(warehouse.spark) as scratch:
        latest = scratch.keep(
            changes.latest_versions(snapshots, warehouse.calendar)
            .join(
                stored_versions.selectExpr("row_id", "snapshot_no AS recorded_no"),
                "row_id",
                "left",
            )
            .filter("recorded_no IS NULL OR snapshot_no >= recorded_no")
        )
        stored_facts = scratch.keep(
            find_redelivered_facts(warehouse.read(FACT_SALES), latest)
        )
        versions = mark_stored(
            latest.filter("NOT snapshot_no <=> recorded_no"), stored_facts
        )
        versions = versions.selectExpr(
            "*", "NOT stored AS inserted", "snapshot_no AS batch_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                DIM_GEOGRAPHY, plan_geography_inserts(warehouse, latest, scratch)
            ),
            lambda: warehouse.append(FACT_VERSIONS, versions),
        )
        corrected_facts = dimensions.fact_sales(latest, warehouse.read(DIM_GEOGRAPHY))
        warehouse.merge(FACT_SALES, corrected_facts.subtract(stored_facts))


def write_customer_history(
    warehouse: Warehouse, snapshots: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite the history table with the SCD Type 2 versions of ``customers`` and return it."""
    warehouse.replace(CUSTOMER_HISTORY, changes.customer_versions(snapshots, customers))
    return warehouse.read(CUSTOMER_HISTORY)
