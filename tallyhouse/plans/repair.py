"""Backfill missing dimension rows for orphaned facts so the views reconcile with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators import dimensions, quality, screening
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import views
from tallyhouse.plans.refresh import append_dimensions
from tallyhouse.plans.reporting import log_summary, assert_reconciled
from tallyhouse.schema import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    STAGING,
    TOTAL_TYPE,
    Star,
    Table,
    get_line_types,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

REPAIR_LOG = Table(
    STAGING,
    "repair_log",
    {
        "column_name": "string",
        "member_id": "string",
        "is_placeholder": "boolean",
        **get_line_types(*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES),
        "fact_rows": "bigint",
        "sales": TOTAL_TYPE,
    },
)
DIMENSION_GRAINS = ["customer", "product", "geography"]


def repair_orphan_facts(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Insert a dimension row for each orphaned foreign key and return the full repair log.

    Attributes come from ``raw``: customers use their values if consistent, and products use their
    canonical record. All other rows, including all geography rows, are placeholders with null
    attributes. Rows are logged before being appended, so a retry loses no entries and adds no duplicates.
    """
    existing = warehouse.star()
    conflicts = screening.conflicting_customers(raw)
    attribute_sources = [
        dimensions.dim_customer(raw).join(conflicts, "customer_id", "anti"),
        dimensions.dim_product(raw),
        existing.geography.limit(0),
    ]
    with Scratch(warehouse.spark) as scratch:
        missing = scratch.keep_all(
            *(
                _missing_members(existing.facts, table.key, dimension, attributes)
                for (table, dimension), attributes in zip(
                    existing.dimensions(), attribute_sources
                )
            )
        )
        repair_log = warehouse.read(REPAIR_LOG)
        new_entries = union_by_name(*missing).join(
            repair_log, ["column_name", "member_id"], "anti"
        )
        warehouse.append(REPAIR_LOG, new_entries)
        append_dimensions(warehouse, Star(*missing, facts=existing.facts))

    views.publish_grain_views(warehouse)
    grain_views = {
        grain: warehouse.view(views.GRAIN_VIEWS[grain]) for grain in DIMENSION_GRAINS
    }
    totals = quality.reconcile_grains(existing.facts, grain_views)
    assert_reconciled(log_summary("Repaired", totals), *DIMENSION_GRAINS)
    return warehouse.read(REPAIR_LOG)


def _missing_members(
    facts: DataFrame, key: str, dimension: DataFrame, attributes: DataFrame
) -> DataFrame:
    totals = facts.groupBy(key).agg(
        count("*").alias("fact_rows"), F.sum("sales").alias("sales")
    )
    return (
        totals.join(dimension, key, "anti")
        .join(attributes.withColumn("is_placeholder", lit(False)), key, "left")
        .fillna(True, ["is_placeholder"])
        .withColumns({"column_name": lit(key), "member_id": col(key).cast("string")})
    )
