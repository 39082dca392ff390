"""Pre-aggregated and denormalized data marts for downstream consumers."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, when

from tallyhouse.functions.dates import MONTH, date_attribute
from tallyhouse.functions.measures import MEASURES
from tallyhouse.operators import estimates, quality, semantic
from tallyhouse.operators.dimensions import FLAT_COLUMNS, flatten
from tallyhouse.operators.joins import combine_summaries, union_by_name
from tallyhouse.operators.series import with_month
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.plans.reporting import log_summary, assert_reconciled
from tallyhouse.schema import (
    FACT_SALES,
    LINE_TYPES,
    SEMANTIC,
    TOTAL_TYPE,
    Partition,
    Star,
    Table,
)
from tallyhouse.sources.scratch import keep
from tallyhouse.sources.warehouse import Warehouse

RESTATED_KPI_TYPES = {
    "sales": TOTAL_TYPE,
    "profit": TOTAL_TYPE,
    "orders": "bigint",
    "customers": "bigint",
}
FLAT_PERIOD_COLUMNS = ["year", "quarter", "year_month"]

MONTHLY_KPIS = Table(
    SEMANTIC,
    "monthly_kpis",
    {MONTH: "date", **RESTATED_KPI_TYPES},
    partition=Partition.by_month("year_month", MONTH),
)
FLAT_SALES = Table(
    SEMANTIC,
    "flat_sales",
    {name: (LINE_TYPES | FACT_SALES.types)[name] for name in FLAT_COLUMNS}
    | dict.fromkeys(FLAT_PERIOD_COLUMNS, "int"),
    partition=Partition("year"),
)
REACH_SUMMARIES = Table(
    SEMANTIC,
    "reach_summaries",
    {"category": "string", MONTH: "date", "sales": TOTAL_TYPE, "customers": "binary"},
)


def write_monthly_kpis(warehouse: Warehouse, facts: DataFrame) -> None:
    """Aggregate ``facts`` by month and overwrite the monthly KPI table."""
    warehouse.replace(MONTHLY_KPIS, semantic.sales_monthly(facts, warehouse.calendar))


def restate_months(
    warehouse: Warehouse, facts: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Update the monthly KPI table for ``new_facts`` and return each month's before and after values.

    ``facts`` is the fact table before the insert. Distinct counts are not additive, so both values
    are recomputed for each affected month. This also makes the write and the result idempotent.
    """
    new_facts = with_month(new_facts, warehouse.calendar).withColumn(
        "is_added", lit(True)
    )
    # Date range predicates are pushed down to the file scan; a filter on the derived month is not.
    month_ranges = new_facts.select(MONTH, last_day(MONTH)).distinct().collect()
    month_filter = reduce(
        or_, (col("order_date").between(*bounds) for bounds in month_ranges), lit(False)
    )
    lines = union_by_name(
        with_month(facts.filter(month_filter), warehouse.calendar), new_facts
    )

    agg_specs = {}
    for name in RESTATED_KPI_TYPES:
        before_expr = f"{MEASURES[name]} FILTER (WHERE is_added IS NULL)"
        agg_specs[f"{name}_before"] = (
            name,
            f"if(any(is_added IS NULL), {before_expr}, NULL)",
        )
        agg_specs[f"{name}_after"] = name, MEASURES[name]
    agg_exprs = (F.expr(expr).alias(alias) for alias, (_, expr) in agg_specs.items())
    restated = keep(
        lines.groupBy(MONTH).agg(count("is_added").alias("added_lines"), *agg_exprs)
    )
    updated_kpis = restated.withColumnsRenamed(
        {f"{name}_after": name for name in RESTATED_KPI_TYPES}
    )
    warehouse.replace_partitions(MONTHLY_KPIS, updated_kpis)

    unchanged = warehouse.read(MONTHLY_KPIS).join(restated, MONTH, "anti")
    return restated.union(
        unchanged.select(MONTH, lit(0), *(name for name, _ in agg_specs.values()))
    )


def export_flat_sales(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite the denormalized sales table, partitioned by year, then reconcile and return it."""
    period_columns = {
        name: when(warehouse.calendar.covers(), date_attribute(name))
        for name in FLAT_PERIOD_COLUMNS
    }
    # Repartition because each write task sorts its rows by year, and they are much wider than fact rows.
    flat = repartition_by_row_count(flatten(star), star.facts.count(), "row_id")
    warehouse.replace(FLAT_SALES, flat.withColumns(period_columns))
    exported = warehouse.read(FLAT_SALES)
    totals = quality.grain_totals(star.facts, "fact"), quality.grain_totals(
        exported, "flat"
    )
    assert_reconciled(log_summary("Flat export", combine_summaries(*totals)), "flat")
    return exported


def write_reach_summaries(
    warehouse: Warehouse, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the customer sketches per category and month, and return the written table."""
    summaries = estimates.reach_summaries(facts, products, warehouse.calendar)
    warehouse.replace(REACH_SUMMARIES, summaries)
    return warehouse.read(REACH_SUMMARIES)
