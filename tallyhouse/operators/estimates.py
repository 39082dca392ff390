"""Approximate KPIs that replace costly exact distinct counts and ranks with fixed-size sketches."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.dates import MONTH, date_attribute
from tallyhouse.functions.measures import DISTINCT_COUNT_COLUMNS, measures, ratio
from tallyhouse.functions.sketches import distinct_estimate, distinct_sketch
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.semantic import TOP_FRACTION
from tallyhouse.operators.series import with_month
from tallyhouse.schema import CALENDAR, TOTAL_TYPE, Calendar

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

ORDER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_distincts(facts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute monthly totals and approximate distinct counts, shuffling sketches instead of keys."""
    estimates = [
        distinct_estimate(key).alias(f"approx_{kind}")
        for kind, key in DISTINCT_COUNT_COLUMNS.items()
    ]
    totals = measures("line_count", "sales", "profit")
    return with_month(facts, calendar).groupBy(MONTH).agg(*totals, *estimates)


def reach_summaries(
    facts: DataFrame, products: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute sales and an HLL sketch of distinct customers for each category and month."""
    return (
        with_month(facts, calendar)
        .join(products, "product_id")
        .groupBy("category", MONTH)
        .agg(*measures("sales"), distinct_sketch("customer_id").alias("customers"))
    )


def reach_rollup(summaries: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Roll up summaries to each category's customer reach by month, quarter, year and overall."""
    period_starts = {unit: trunc(MONTH, unit) for unit in ("month", "quarter", "year")}
    period_starts["all"] = lit(calendar.first_day)
    periods = [
        struct(lit(unit).alias("period_type"), start.alias("period_start"))
        for unit, start in period_starts.items()
    ]
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("category", "period_type", "period_start")
        .agg(
            F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def top_customers_share(
    facts: DataFrame, customers: DataFrame, fraction: Decimal = TOP_FRACTION
) -> DataFrame:
    """Estimate the sales cutoff for the top customers, and their share of sales, without a sort.

    Sales above the estimated cutoff are summed exactly. Any shortfall or excess against the target
    customer count is added or subtracted at the cutoff value, which also handles ties.
    """
    totals = facts.groupBy("customer_id").agg(*measures("sales"))
    totals = totals.join(customers, "customer_id", "semi")
    sales = col("sales")
    cutoff = totals.agg(_quantiles(sales, float(1 - fraction))).scalar()
    is_above_cutoff = sales.cast("double") > col("cutoff")
    summary = totals.withColumn("cutoff", cutoff).agg(
        count("*").alias("total_customers"),
        F.sum(sales).cast(TOTAL_TYPE).alias("total_sales"),
        floor(count("*") * lit(fraction)).cast("bigint").alias("places"),
        count_if(is_above_cutoff).alias("customers_above"),
        F.sum(when(is_above_cutoff, sales).otherwise(0))
        .cast("double")
        .alias("sales_above"),
        _nearest_exact_value(sales, col("cutoff")).alias("cutoff_sales"),
    )
    top_sales_sql = (
        "sales_above + (places - customers_above) * cast(cutoff_sales AS double)"
    )
    return summary.selectExpr(
        "total_customers",
        "total_sales",
        "if(places > 0, cutoff_sales, NULL) AS cutoff_sales",
        f"if(places > 0, {ratio(top_sales_sql, 'total_sales')}, NULL) AS approx_share",
    )


def order_value_quantiles(
    facts: DataFrame, customers: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each year and segment."""
    order_values = (
        facts.filter(calendar.covers())
        .join(customers, "customer_id")
        .groupBy(date_attribute("year"), "segment", "order_id")
        .agg(*measures("sales"))
        .select(struct("year", "segment").alias("market"), "sales")
    )
    sales = col("sales")
    estimates = order_values.groupBy("market").agg(
        _quantiles(sales, list(ORDER_QUANTILES.values())).alias("estimates")
    )
    quantiles = [
        _nearest_exact_value(sales, col("estimates")[index]).alias(name)
        for index, name in enumerate(ORDER_QUANTILES)
    ]
    return (
        skew_aware_join(order_values, estimates, "market")
        .groupBy("market.year", "market.segment")
        .agg(count("*").alias("orders"), *quantiles)
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: null and empty counts, max length, approximate distinct count."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_count"),
            count_if(col(name) == "").alias("empty_count"),
            F.max(length(name)).alias("max_length"),
            distinct_estimate(name).alias("approx_distinct"),
        )
        for name in raw_df.columns
    ]
    return raw_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _quantiles(amount: Column, probabilities: float | list[float]) -> Column:
    return percentile_approx(amount.cast("double"), probabilities, QUANTILE_ACCURACY)


def _nearest_exact_value(amount: Column, estimate: Column) -> Column:
    """Recover the exact amount for an estimate, since the sketch stores amounts as doubles."""
    return F.max(when(amount.cast("double") <= estimate, amount))
