"""The staging layer: cast raw lines to their target types and profile them before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    typeof,
    when,
)

from tallyhouse.functions.parsing import converted
from tallyhouse.functions.sql_text import SqlOperator
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.schema import CALENDAR, CAST_COLUMNS, LINE_TYPES, Calendar


@SqlOperator
def parse_lines(
    raw: str, calendar: Calendar = CALENDAR, keep: Sequence[str] = ()
) -> str:
    """Cast the ids, dates and amounts of every line, passing the ``keep`` columns through.

    ``unreadable`` flags lines with a failed cast, and the ``text`` struct holds the raw values of
    the cast columns. The casts run inside a one-row generator to block predicate pushdown;
    otherwise every filter would parse the text again.
    """
    casts = ", ".join(f"{converted(name, calendar)} AS {name}" for name in CAST_COLUMNS)
    columns = ", ".join(
        f"{'typed' if name in CAST_COLUMNS else 'line'}.{name}"
        for name in [*keep, *LINE_TYPES]
    )
    cast_failed = " OR ".join(
        f"line.{name} IS NOT NULL AND typed.{name} IS NULL" for name in CAST_COLUMNS
    )
    raw_fields = ", ".join(f"line.{name}" for name in CAST_COLUMNS)
    return f"""
        SELECT {columns}, {cast_failed} AS unreadable, struct({raw_fields}) AS text
        FROM {raw} AS line LATERAL VIEW inline(array(struct({casts}))) typed
    """


@SqlOperator
def type_sales(
    raw: str, calendar: Calendar = CALENDAR, keep: Sequence[str] = ()
) -> str:
    """Build the typed staging view, dropping lines with a failed cast."""
    parsed = parse_lines.sql(raw, calendar, keep)
    return f"SELECT * EXCEPT (unreadable, text) FROM ({parsed}) WHERE NOT unreadable"


def raw_text_columns() -> list[Column]:
    """Return the columns that hold a parsed line's raw values."""
    return [
        col(f"text.{name}" if name in CAST_COLUMNS else name) for name in LINE_TYPES
    ]


def cast_violations(raw: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return one row per failed cast, with the raw row id, column name and raw value."""
    violations = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isNull(), col(f"text.{name}")).alias("raw_value"),
        )
        for name in CAST_COLUMNS
    ]
    return (
        parse_lines(raw, calendar)
        .filter("unreadable")
        .select("text.row_id", inline(array(*violations)))
        .filter(col("raw_value").isNotNull())
    )


def preview_raw(raw: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return up to ``num_rows`` arbitrary lines without a full scan."""
    return raw.limit(num_rows)


def profile_raw(raw: DataFrame) -> DataFrame:
    """Return the row count and the min and max order date, compared as strings."""
    return raw.agg(
        count("*").alias("raw_rows"), *_min_max_columns("order_date", suffix="_raw")
    )


def profile_typed(typed: DataFrame) -> DataFrame:
    """Return the row count, the order and ship date ranges, and min, max and total sales."""
    return typed.agg(
        count("*").alias("typed_rows"),
        *_min_max_columns("order_date"),
        *_min_max_columns("ship_date"),
        *_min_max_columns("sales"),
        F.sum("sales").alias("total_sales"),
    )


def profile_dates(typed: DataFrame) -> DataFrame:
    """Return the order and ship date ranges, for comparison with the calendar."""
    return typed.agg(*_min_max_columns("order_date"), *_min_max_columns("ship_date"))


def profile_sales(typed: DataFrame) -> DataFrame:
    """Return min, max and total sales."""
    return profile_typed(typed).select("min_sales", "max_sales", "total_sales")


def staging_profile(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Combine a delivery's raw and typed profiles into one row."""
    return combine_summaries(profile_raw(raw), profile_typed(typed))


def measure_types(typed: DataFrame) -> DataFrame:
    """Return the data types of sales and profit, or no row if the input is empty."""
    types = [typeof(col(name)).alias(f"{name}_type") for name in ("sales", "profit")]
    return typed.select(types).limit(1)


def _min_max_columns(column: str, suffix: str = "") -> list[Column]:
    return [
        expr(f"{agg}({column}) AS {agg}_{column}{suffix}") for agg in ("min", "max")
    ]
