"""KPI definitions, written as SQL strings so that catalog views and DataFrames can share them.

Monetary amounts are summed as decimals, so totals are exact regardless of partitioning. Ratios and
means are doubles computed from those exact sums, and are null when the denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse.schema import TOTAL_TYPE


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio as a double, which is null when the denominator is zero."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


def growth_rate(current: str, previous: str) -> str:
    """Return SQL for the change relative to the signed previous value: -10 to 10 gives -2."""
    return ratio(f"{current} - {previous}", previous)


def trailing_mean(amount: str, window_size: int, window: str) -> str:
    """Return SQL for a moving average of up to ``window_size`` rows ending at the current row."""
    frame = f"OVER ({window} ROWS {window_size - 1} PRECEDING)"
    return ratio(f"sum({amount}) {frame}", f"count({amount}) {frame}")


# Maps each distinct-count measure to the fact column it counts.
DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}

MEASURES = {
    "line_count": "count(*)",
    "sales": "sum(sales)",
    "profit": "sum(profit)",
    "quantity": "sum(quantity)",
    "avg_discount": ratio("sum(discount)", "count(discount)"),
    **{
        name: f"count(DISTINCT {column})"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    },
    "profit_margin": ratio("sum(profit)", "sum(sales)"),
    "first_order_date": "min(order_date)",
    "last_order_date": "max(order_date)",
    "last_ship_date": "max(ship_date)",
}


def measures_sql(*names: str) -> str:
    """Return the named measures as a SQL select list."""
    return ", ".join(f"{MEASURES[name]} AS {name}" for name in names)


def measures(*names: str) -> list[Column]:
    """Return the named measures as columns to pass to ``agg``."""
    return [expr(MEASURES[name]).alias(name) for name in names]


def sum_or_zero(amount: Column | str) -> Column:
    """Cast a monetary total to ``TOTAL_TYPE``, replacing the null from an empty sum with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)
