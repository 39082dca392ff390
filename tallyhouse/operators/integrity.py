"""Primary key, unique, not-null and foreign key checks, run on load since Parquet enforces none.

Each check returns its violations; an empty result means the constraint holds.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    to_json,
    when,
)

from tallyhouse.operators.joins import union_by_name
from tallyhouse.schema import (
    CALENDAR,
    GEOGRAPHY_COLUMNS,
    REQUIRED_COLUMNS,
    STAR_TABLES,
    Calendar,
    Star,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import keep

NOT_NULL_FACT_COLUMNS = [*REQUIRED_COLUMNS, "geography_id"]

# Keys from all tables are validated together, using one value column per data type.
KEY_TYPES = {"text": "string", "number": "bigint", "day": "date"}


class ConstraintError(ValueError):
    """Raised when rows about to be written violate the star schema's constraints."""


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    has_null_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    return _row_counts(df, keys).filter(f"row_count > 1 OR {has_null_sql}")


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate tuples with their ``row_count``, ignoring tuples that contain a null."""
    return _row_counts(df.dropna(subset=list(columns)), columns).filter("row_count > 1")


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each of ``columns`` that contains nulls."""
    null_counts = df.agg(
        *(count_if(col(column).isNull()).alias(column) for column in columns)
    )
    return null_counts.unpivot([], list(columns), "column_name", "null_count").filter(
        "null_count > 0"
    )


def foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null ``column`` has no matching ``key`` in the parent.

    The distinct missing keys are materialised first. As long as there are few of them, their rows
    can then be selected without shuffling the child.
    """
    parent_keys = parent.select(col(key).alias(column))
    missing_keys = keep(
        child.select(column).distinct().join(parent_keys, column, "anti")
    )
    return child.join(missing_keys, column, "semi").select(child.columns)


def orphaned_facts(star: Star, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return one row per fact and reference to a missing dimension member or calendar date."""
    checks = {
        table.key: partial(
            foreign_key_violations, star.facts, table.key, dimension_df, table.key
        )
        for table, dimension_df in star.dimensions()
    }
    orphans = dict(
        zip(checks, run_concurrently(star.facts.sparkSession, *checks.values()))
    )
    orphans["order_date"] = star.facts.filter(~calendar.covers())
    return union_by_name(
        *(
            facts.select(
                "row_id",
                lit(column).alias("column_name"),
                col(column).cast("string").alias("missing_value"),
            )
            for column, facts in orphans.items()
        )
    )


def constraint_violations(
    incoming: Star, dates: DataFrame, existing: Star | None = None
) -> DataFrame:
    """Return ``rule`` and ``violations`` for each constraint that ``incoming`` would violate.

    ``dates`` is the date dimension. If ``existing`` is given, the write is an append: incoming keys
    must be new, and foreign keys may reference existing dimension members. Violations already
    present in the existing tables are not reported.

    All key occurrences go into one aggregation, so the key constraints share a single shuffle.
    """
    dimension_keys = [table.key for table, _ in incoming.dimensions()]
    key_occurrences = [
        *_select_unique_keys(incoming, "new"),
        *(_select_unique_keys(existing, "old") if existing is not None else []),
        _unpivot_columns(
            dates.select(col("date_key").alias("order_date")), "old", ["order_date"]
        ),
        _unpivot_columns(incoming.facts, "pointer", [*dimension_keys, "order_date"]),
    ]
    role_counts = [
        count_if(col("role") == role).alias(role) for role in ("new", "old", "pointer")
    ]
    keys = union_by_name(*key_occurrences).groupBy("name", *KEY_TYPES).agg(*role_counts)
    keys = keys.withColumn(
        "is_null", expr(" AND ".join(f"{field} IS NULL" for field in KEY_TYPES))
    )
    violation_type = (
        when(expr("new > 0 AND is_null"), "null key")
        .when(expr("new > 0 AND new + old > 1"), "repeated")
        .when(expr("new + old = 0 AND NOT is_null"), "unknown")
    )
    null_checks = [
        when(col(name).isNull(), f"missing {name}") for name in NOT_NULL_FACT_COLUMNS
    ]
    invalid_facts = incoming.facts.filter(coalesce(*null_checks).isNotNull())
    violations = union_by_name(
        keys.select(concat(violation_type, lit(" "), "name").alias("rule")),
        invalid_facts.select(explode(array(*null_checks)).alias("rule")),
    )
    return violations.dropna().groupBy("rule").agg(F.count("*").alias("violations"))


def enforce_constraints(
    incoming: Star, dates: DataFrame, existing: Star | None = None
) -> None:
    """Raise ``ConstraintError`` if writing ``incoming`` would violate any constraint."""
    violations = sorted(constraint_violations(incoming, dates, existing).collect())
    if violations:
        raise ConstraintError(
            "; ".join(f"{rule} ({count} times)" for rule, count in violations)
        )


def _select_unique_keys(star: Star, role: str) -> list[DataFrame]:
    """Select each table's primary keys, plus the geography natural keys that contain no nulls."""
    geo_keys = star.geography.dropna(subset=GEOGRAPHY_COLUMNS).select(
        to_json(array(*GEOGRAPHY_COLUMNS)).alias("place")
    )
    primary_keys = [
        _unpivot_columns(df, role, [table.key]) for table, df in zip(STAR_TABLES, star)
    ]
    return [*primary_keys, _unpivot_columns(geo_keys, role, ["place"])]


def _unpivot_columns(df: DataFrame, role: str, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``role``, column ``name`` and typed value."""

    def build_struct_sql(column: str, data_type: str) -> str:
        value_fields = (
            f"cast({column if field_type == data_type else 'NULL'} AS {field_type}) AS {field}"
            for field, field_type in KEY_TYPES.items()
        )
        return (
            f"struct('{role}' AS role, '{column}' AS name, {', '.join(value_fields)})"
        )

    structs_sql = ", ".join(
        build_struct_sql(*column) for column in df.select(columns).dtypes
    )
    return df.selectExpr(f"inline(array({structs_sql}))")


def _row_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))
