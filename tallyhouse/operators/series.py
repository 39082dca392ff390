"""Monthly time series by product, state and cohort, and KPIs over trailing periods.

Facts are aggregated to monthly grain before any window function, so no window partition has more
rows than the calendar has months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    map_from_entries,
    month,
    months_between,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import MONTH, date_attribute
from tallyhouse.functions.measures import growth_rate, measures, sum_or_zero
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.members import AMOUNTS, HEADLINE_KINDS, member_rows
from tallyhouse.operators.semantic import sales_monthly_ma
from tallyhouse.schema import CALENDAR, TOTAL_TYPE, Calendar


def with_month(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter facts to order dates within the calendar and add ``start_of_month``."""
    return facts.filter(calendar.covers()).select("*", date_attribute(MONTH))


def product_monthly_yoy(
    facts: DataFrame, products: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute monthly year-over-year KPIs per product, matching the prior-year month by date."""
    yoy_measures = [*AMOUNTS, "orders"]
    monthly = (
        with_month(facts, calendar)
        .groupBy("product_id", MONTH)
        .agg(*measures(*yoy_measures))
    )
    same_month_window = Window.partitionBy("product_id", month(MONTH)).orderBy(MONTH)
    previous = lag(struct(MONTH, *yoy_measures)).over(same_month_window)
    is_prior_year = col("previous")[MONTH] == add_months(MONTH, -12)
    return (
        monthly.join(products.select("product_id", "category"), "product_id")
        .withColumn("previous", previous)
        .withColumn("ly", when(is_prior_year, col("previous")))
        .selectExpr(
            "product_id",
            MONTH,
            "category",
            *yoy_measures,
            *(f"ly.{name} AS {name}_ly" for name in yoy_measures),
            *(
                f"{growth_rate(name, f'ly.{name}')} AS {name}_yoy_pct"
                for name in AMOUNTS
            ),
        )
    )


def state_monthly_ma(
    facts: DataFrame, geography: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute monthly sales, profit and moving averages per state, zero-filling missing months."""
    state_keys = ["country", "region", "state"]
    monthly = (
        with_month(facts, calendar)
        .join(geography, "geography_id")
        .groupBy(*state_keys, MONTH)
        .agg(struct(*measures(*AMOUNTS)).alias("totals"))
    )
    totals_by_month = map_from_entries(collect_list(struct(MONTH, "totals")))
    totals = try_element_at("by_month", col(MONTH))
    zero_filled = (
        monthly.groupBy(state_keys)
        .agg(totals_by_month.alias("by_month"))
        .withColumn(MONTH, explode(calendar.months()))
        .select(
            *state_keys,
            MONTH,
            *(sum_or_zero(totals[name]).alias(name) for name in AMOUNTS),
        )
    )
    return sales_monthly_ma(zero_filled, within=state_keys)


def trailing_year_kpis(facts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute trailing 12-month (``_12m``) and year-to-date (``_ytd``) KPIs per calendar month.

    Each member is counted once per period, in its first active month: the one with no previous
    active month inside the period. Members can therefore be pre-aggregated by (month, previous
    active month), and that small table is exploded across the periods instead of the facts.
    """
    previous_month = lag(MONTH).over(
        Window.partitionBy("kind", "member").orderBy(MONTH)
    )
    period_ends = sequence(MONTH, add_months(MONTH, 11), expr("INTERVAL 1 MONTH"))
    contributions = (
        member_rows(with_month(facts, calendar), [MONTH])
        .withColumn("previous", previous_month)
        .groupBy("kind", MONTH, "previous")
        .agg(count("*").alias("members"), *measures(*AMOUNTS))
        .withColumn("period_end", explode(period_ends))
        .filter(col("period_end") <= calendar.last_day)
    )
    month_spine = facts.sparkSession.range(0, 1, numPartitions=1).select(
        explode(calendar.months()).alias("period_end")
    )

    kpis = []
    period_starts = {
        "12m": add_months("period_end", -11),
        "ytd": trunc("period_end", "year"),
    }
    for period, start in period_starts.items():
        in_period = col(MONTH) >= start
        first_in_period = in_period & (
            col("previous").isNull() | (col("previous") < start)
        )
        for name in AMOUNTS:
            total = F.sum(when(in_period, col(name)))
            kpis.append(sum_or_zero(total).alias(f"{name}_{period}"))
        for kind in HEADLINE_KINDS:
            member_count = when(
                first_in_period & (col("kind") == kind), col("members")
            ).otherwise(0)
            kpis.append(F.sum(member_count).alias(f"{kind}_{period}"))
    periods = union_by_name(contributions, month_spine).groupBy("period_end").agg(*kpis)
    return periods.withColumnRenamed("period_end", MONTH)


def customer_cohort_retention(
    facts: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute active customers, retention and sales by first-order month and months elapsed."""
    activity = (
        with_month(facts, calendar)
        .groupBy("customer_id", MONTH)
        .agg(*measures("sales"))
    )
    months_since = (
        months_between(MONTH, "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their first month, so cohort size is the maximum active count.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.withColumn(
            "cohort_month", F.min(MONTH).over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_customers"),
            (col("active_customers") / cohort_size).alias("retention"),
            "sales",
        )
    )
