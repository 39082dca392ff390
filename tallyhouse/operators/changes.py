"""Change detection, latest-version selection and history tracking for previously loaded rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.dimensions import place_is_complete
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.screening import line_validation_error
from tallyhouse.operators.staging import parse_lines
from tallyhouse.schema import (
    CALENDAR,
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    LINE_MEASURES,
    LINE_BASE_COLUMNS,
    GEOGRAPHY_COLUMNS,
    TOTAL_TYPE,
    Calendar,
    Table,
)


def ignored_fact_changes(typed_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return changed columns and deltas for incoming lines that differ from their stored fact."""
    compare_columns = [
        name for name in LINE_BASE_COLUMNS + LINE_MEASURES if name != "row_id"
    ]
    changed_columns = [
        when(expr(f"NOT line.{name} <=> fact.{name}"), name) for name in compare_columns
    ]
    deltas = [
        expr(f"line.{name} - fact.{name}").cast(TOTAL_TYPE).alias(f"{name}_delta")
        for name in ("sales", "profit")
    ]
    return (
        typed_lines.alias("line")
        .join(facts.alias("fact"), "row_id")
        .select(
            "row_id", concat_ws(",", *changed_columns).alias("changed_columns"), *deltas
        )
        .filter(col("changed_columns") != "")
    )


def ignored_dimension_changes(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return incoming customer and product attributes that differ from the stored values."""
    differences = union_by_name(
        _pair_incoming_with_stored(lines, customers, DIM_CUSTOMER),
        _pair_incoming_with_stored(lines, products, DIM_PRODUCT),
    ).filter("NOT staged_value <=> stored_value")
    return differences.groupBy(
        "column_name", "member_id", "staged_value", "stored_value"
    ).agg(F.sum("count").alias("line_count"))


def latest_versions(snapshots: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """For each ``row_id``, return its valid line from the latest snapshot that has exactly one.

    A line is valid if it passes validation and has no null geography columns. The snapshot is
    selected using only the key columns, so full rows are shuffled at most once.
    """
    lines = parse_lines(snapshots, calendar, keep=["snapshot_no"])
    valid_lines = lines.filter(
        line_validation_error(calendar).isNull() & place_is_complete()
    )
    unique_keys = (
        valid_lines.groupBy("row_id", "snapshot_no").count().filter("count = 1")
    )
    latest_keys = unique_keys.groupBy("row_id").agg(
        F.max("snapshot_no").alias("snapshot_no")
    )
    latest_lines = valid_lines.join(latest_keys, ["row_id", "snapshot_no"], "semi")
    return latest_lines.select(
        *LINE_BASE_COLUMNS, *GEOGRAPHY_COLUMNS, *LINE_MEASURES, "snapshot_no"
    )


def customer_versions(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and segment, with version numbers.

    The stored row is the first version. A snapshot with conflicting attributes for a customer is
    ignored for that customer. The window functions process one row per customer and snapshot,
    regardless of how many lines the customer has.
    """
    incoming = (
        snapshots.filter(col("customer_id").isNotNull())
        .select("snapshot_no", *DIM_CUSTOMER.columns)
        .distinct()
        .groupBy("customer_id", "snapshot_no")
        .agg(
            count("*").alias("pairs"), F.max(struct(CUSTOMER_ATTRIBUTES)).alias("pair")
        )
        .filter("pairs = 1")
    )
    stored = customers.select("customer_id", struct(CUSTOMER_ATTRIBUTES).alias("pair"))
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("snapshot_no"))
    next_start = lead("snapshot_no").over(window)
    return (
        union_by_name(incoming, stored)
        .withColumn("previous", lag("pair").over(window))
        .filter("NOT pair <=> previous")
        .select(
            "customer_id",
            row_number().over(window).alias("version_no"),
            "pair.*",
            col("snapshot_no").alias("from_snapshot"),
            next_start.alias("to_snapshot"),
            next_start.isNull().alias("is_current"),
        )
    )


def _pair_incoming_with_stored(
    lines: DataFrame, members: DataFrame, dimension: Table
) -> DataFrame:
    """Unpivot incoming records to one row per attribute, with the stored value and line count."""
    attributes = [name for name in dimension.columns if name != dimension.key]
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col(f"line.{name}").alias("staged_value"),
            col(f"member.{name}").alias("stored_value"),
        )
        for name in attributes
    ]
    return (
        lines.groupBy(dimension.columns)
        .count()
        .alias("line")
        .join(members.alias("member"), dimension.key)
        .select(
            col(dimension.key).alias("member_id"), "count", inline(array(*value_pairs))
        )
    )
