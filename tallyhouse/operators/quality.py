"""Data quality audits that reconcile the warehouse with source data, and views with the facts.

Metrics are reported side by side, with no pass/fail status. Sums over empty inputs are null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from tallyhouse.functions.dates import date_attribute
from tallyhouse.functions.measures import measures, sum_or_zero
from tallyhouse.functions.sql_text import SqlOperator
from tallyhouse.operators import screening
from tallyhouse.operators.dimensions import place_is_complete
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.members import AMOUNTS, HEADLINE_KINDS, member_rows
from tallyhouse.operators.staging import parse_lines
from tallyhouse.schema import CALENDAR, GEOGRAPHY_COLUMNS, TOTAL_TYPE, Calendar, Star

# Each source line is assigned to the first matching class.
LINE_CLASSES = [
    screening.UNREADABLE,
    screening.MISSING_VALUE,
    screening.OUTSIDE_CALENDAR,
    screening.INCOMPLETE_PLACE,
    "stored",
    "new",
]


@SqlOperator
def duplicate_row_ids(typed: str) -> str:
    """Return duplicate staged row ids with their ``row_count``. Nulls are grouped as one id."""
    return f"SELECT row_id, count(1) AS row_count FROM {typed} GROUP BY ALL HAVING row_count > 1"


@SqlOperator
def rows_not_loaded(typed: str, facts: str) -> str:
    """Return the staged lines whose id is null or missing from the fact table."""
    return f"""
        SELECT row_id, order_id, order_date, customer_id, product_id, sales, profit
        FROM {typed} ANTI JOIN {facts} USING (row_id)
    """


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """Return the row count of ``df`` as a single row with a column named ``alias``."""
    return df.agg(count("*").alias(alias))


def audit_counts(typed: DataFrame, facts: DataFrame) -> DataFrame:
    """Count duplicate ids and unloaded rows in one pass; both are 0 after loading a clean batch."""
    loaded_ids = facts.select("row_id", lit(True).alias("loaded"))
    id_counts = typed.groupBy("row_id").count().join(loaded_ids, "row_id", "left")
    return id_counts.selectExpr(
        "count_if(count > 1) AS duplicate_row_id_count",
        "coalesce(sum(count) FILTER (WHERE loaded IS NULL), 0) AS new_rows_not_loaded_count",
    )


def reconcile_row_counts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staging and fact table row counts side by side."""
    return combine_summaries(
        row_count(staged, "staging_rows"), row_count(facts, "fact_rows")
    )


def member_counts(star: Star) -> DataFrame:
    """Return the row counts of the customer, product and geography dimensions."""
    return combine_summaries(
        row_count(star.customers, "customer_count"),
        row_count(star.products, "product_count"),
        row_count(star.geography, "geography_count"),
    )


def dimension_counts(star: Star, dates: DataFrame) -> DataFrame:
    """Return the row counts of all four dimensions."""
    return combine_summaries(member_counts(star), row_count(dates, "date_count"))


def calendar_bounds(dates: DataFrame) -> DataFrame:
    """Return the min date, max date and row count of the date dimension."""
    return dates.agg(
        F.min("date_key").alias("min_date"),
        F.max("date_key").alias("max_date"),
        count("*").alias("date_rows"),
    )


def date_coverage(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join daily fact counts and sales to the date dimension to reveal gaps in the loaded data."""
    daily_totals = facts.groupBy(col("order_date").alias("date_key")).agg(
        count("*").alias("fact_rows"), F.sum("sales").alias("sales")
    )
    coverage = dates.join(daily_totals, "date_key", "left").fillna(0, ["fact_rows"])
    return coverage.withColumn("sales", sum_or_zero("sales"))


def fact_duplicate_count(facts: DataFrame) -> DataFrame:
    """Count duplicates as fact rows minus distinct ids, so an id on three rows counts twice."""
    return facts.agg((count("*") - count_distinct("row_id")).alias("duplicate_row_ids"))


def missing_geography(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Return locations with no geography match, and their line counts. Incomplete ones never match."""
    locations = lines.groupBy(GEOGRAPHY_COLUMNS).agg(count("*").alias("line_count"))
    return locations.join(geography, GEOGRAPHY_COLUMNS, "anti").withColumn(
        "incomplete", ~place_is_complete()
    )


def missing_geography_count(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Count the lines with no match in the geography dimension."""
    unmatched_count = coalesce(F.sum("line_count"), lit(0))
    return missing_geography(lines, geography).agg(
        unmatched_count.alias("missing_geography_matches")
    )


def kpi_checkpoint(facts: DataFrame) -> DataFrame:
    """Compute headline KPIs over the whole fact table, for comparison with a dashboard."""
    distinct_counts = facts.agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("active_customers"),
    )
    return combine_summaries(post_load_totals(facts).drop("fact_rows"), distinct_counts)


def post_load_totals(facts: DataFrame) -> DataFrame:
    """Return the row count, total sales and total profit of the fact table."""
    totals = [F.sum(name).alias(f"total_{name}") for name in AMOUNTS]
    return facts.agg(count("*").alias("fact_rows"), *totals)


def grain_totals(view: DataFrame, grain: str) -> DataFrame:
    """Aggregate a view into ``<grain>_rows``, ``<grain>_sales`` and ``<grain>_profit``."""
    totals = [F.sum(name).cast(TOTAL_TYPE).alias(f"{grain}_{name}") for name in AMOUNTS]
    return view.agg(count("*").alias(f"{grain}_rows"), *totals)


def reconcile(facts: DataFrame, view: DataFrame, grain: str) -> DataFrame:
    """Return the sales and profit totals of the fact table and a view side by side."""
    totals = combine_summaries(grain_totals(facts, "fact"), grain_totals(view, grain))
    return totals.select(
        *(f"{prefix}_{name}" for name in AMOUNTS for prefix in ("fact", grain))
    )


def reconcile_grains(facts: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the sales and profit totals of the fact table and each grain's view in one row."""
    tables = {"fact": facts, **views}
    totals = combine_summaries(
        *(grain_totals(view, grain) for grain, view in tables.items())
    )
    return totals.drop(*(f"{grain}_rows" for grain in tables))


def warehouse_validation(staged: DataFrame, star: Star, dates: DataFrame) -> DataFrame:
    """Combine all post-load checks into one row."""
    return combine_summaries(
        reconcile_row_counts(staged, star.facts),
        dimension_counts(star, dates),
        calendar_bounds(dates).drop("date_rows"),
        fact_duplicate_count(star.facts),
        missing_geography_count(staged, star.geography),
        kpi_checkpoint(star.facts),
    )


def source_kpi_reconciliation(validated: DataFrame) -> DataFrame:
    """Compare monthly KPIs for all parsed source lines with those for the lines loaded as facts."""
    lines = validated.filter(~col("reason").eqNullSafe(screening.UNREADABLE)).select(
        "*",
        date_attribute("start_of_month"),
        (col("reason").isNull() & screening.is_new_fact()).alias("loaded"),
    )
    filters = {"source": lit(True), "warehouse": col("loaded")}
    amounts = {
        f"{prefix}_{name}": when(condition, col(name))
        for name in AMOUNTS
        for prefix, condition in filters.items()
    }
    counts = [
        count(when(condition & (col("kind") == kind), col("member"))).alias(
            f"{prefix}_{kind}"
        )
        for kind in HEADLINE_KINDS
        for prefix, condition in filters.items()
    ]
    return (
        member_rows(lines, ["start_of_month", "loaded"])
        .groupBy("start_of_month", "kind", "member")
        .agg(
            bool_or("loaded").alias("loaded"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
        .groupBy("start_of_month")
        .agg(*(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in amounts), *counts)
    )


def snapshot_quality(
    snapshots: DataFrame, facts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count each snapshot's lines by class and sum the sales of its new lines."""
    error = screening.line_validation_error(calendar).when(
        ~place_is_complete(), screening.INCOMPLETE_PLACE
    )
    id_totals = (
        parse_lines(snapshots, calendar, keep=["snapshot_no"])
        .groupBy("snapshot_no", "row_id", error.alias("fault"))
        .agg(*measures("line_count", "sales"))
    )
    line_class = coalesce("fault", when(col("stored"), "stored").otherwise("new"))

    def sum_for_class(measure: str, class_name: str) -> Column:
        return F.sum(when(line_class == class_name, col(measure)).otherwise(0))

    return (
        screening.mark_stored(
            id_totals, screening.find_redelivered_facts(facts, snapshots)
        )
        .groupBy("snapshot_no")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                sum_for_class("line_count", name).alias(f"{name}_lines")
                for name in LINE_CLASSES
            ),
            sum_for_class("sales", "new").cast(TOTAL_TYPE).alias("new_sales"),
        )
    )
