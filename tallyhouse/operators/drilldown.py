"""Drill-down reports that slice facts by several dimensions or at a finer grain than KPI views."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.dates import date_attribute
from tallyhouse.functions.measures import measures, ratio
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.members import grouping_set_kpis
from tallyhouse.operators.semantic import TOP_FRACTION, top_share_sql, pareto, summarise
from tallyhouse.schema import (
    CALENDAR,
    GEOGRAPHY_COLUMNS,
    PRODUCT_CATEGORY_COLUMNS,
    Calendar,
    Star,
)
from tallyhouse.sources.scratch import keep

DASHBOARD_FILTERS = ["year", "segment", "region", "category"]


def dashboard_cube(star: Star, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute headline KPIs for every combination of the dashboard filters.

    ``rolled_up`` is a bitmask of the filters that aren't applied; the first is the highest bit.
    """
    facts = star.facts.filter(calendar.covers()).select("*", date_attribute("year"))
    for table, dimension_df in star.dimensions():
        facts = facts.join(dimension_df, table.key)
    grouping_sets = {
        mask: [
            name
            for bit, name in enumerate(reversed(DASHBOARD_FILTERS))
            if not mask >> bit & 1
        ]
        for mask in range(2 ** len(DASHBOARD_FILTERS))
    }
    return grouping_set_kpis(
        facts, DASHBOARD_FILTERS, grouping_sets, "rolled_up", star.facts.count()
    )


def geography_rollup(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up KPIs from postal code to grand total (``depth`` 0), with each share of parent sales."""
    grouping_sets = {
        depth: GEOGRAPHY_COLUMNS[:depth] for depth in range(len(GEOGRAPHY_COLUMNS) + 1)
    }
    geo_facts = facts.join(geography, "geography_id")
    kpis = keep(
        grouping_set_kpis(
            geo_facts, GEOGRAPHY_COLUMNS, grouping_sets, "depth", facts.count()
        )
    )

    def build_path(depth: Column) -> Column:
        return F.slice(array(*GEOGRAPHY_COLUMNS), 1, depth).alias("path")

    depth = col("depth")
    parents = kpis.select(build_path(depth), col("sales").alias("parent_sales"))
    children = kpis.select("*", build_path(when(depth > 0, depth - 1)))
    return skew_aware_join(children, parents, "path").selectExpr(
        *kpis.columns, f"{ratio('sales', 'parent_sales')} AS share_of_parent"
    )


def product_sales_ranked(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the Pareto curve of product sales, including each product's rank in its category."""
    totals = facts.groupBy("product_id").agg(*measures("sales"))
    totals = keep(products.select("product_id", "category").join(totals, "product_id"))
    category_ranks = pareto(totals, "product", within=["category"]).select(
        "product_id", col("product_rank").alias("category_rank")
    )
    ranked = pareto(totals, "product").join(category_ranks, "product_id")
    return ranked.select(
        *totals.columns,
        "product_rank",
        "category_rank",
        "sales_share",
        "cum_sales_share",
        "product_pct_rank",
    )


def top_customers_share_by_segment(
    facts: DataFrame,
    customers: DataFrame,
    calendar: Calendar = CALENDAR,
    fraction: Decimal = TOP_FRACTION,
) -> DataFrame:
    """Compute the top customers' share of sales for each year and segment."""
    totals = (
        facts.filter(calendar.covers())
        .groupBy("customer_id", date_attribute("year"))
        .agg(*measures("sales"))
        .join(customers.select("customer_id", "segment"), "customer_id")
    )
    group_keys = ["year", "segment"]
    return (
        pareto(totals, "customer", within=group_keys)
        .groupBy(group_keys)
        .agg(
            count("*").alias("customers"),
            floor(count("*") * lit(fraction)).cast("bigint").alias("top_customers"),
            F.max("total_sales").alias("sales"),
            expr(top_share_sql(fraction)).alias("top20pct_sales_share"),
        )
    )


def top_products_per_region(
    star: Star, calendar: Calendar = CALENDAR, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products for each year and region, with their share of its sales.

    Each task keeps only its local ``top_n`` per region before the window shuffle, and product names
    are joined only after the rank filter.
    """
    market = struct("year", "country", "region").alias("market")
    geo_facts = star.facts.filter(calendar.covers()).join(
        star.geography, "geography_id"
    )
    totals = keep(
        geo_facts.groupBy(date_attribute("year"), "country", "region", "product_id")
        .agg(*measures("sales", "profit"))
        .join(star.products, "product_id", "semi")
        .select(market, "product_id", "sales", "profit")
    )
    rank_window = Window.partitionBy("market").orderBy(desc("sales"), "product_id")
    return (
        totals.withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .join(
            totals.groupBy("market").agg(F.sum("sales").alias("market_sales")), "market"
        )
        .join(star.products, "product_id")
        .select(
            "market.*",
            "product_rank",
            "product_id",
            "product_name",
            "sales",
            "profit",
            expr(ratio("sales", "market_sales")).alias("sales_share"),
        )
    )


def order_sales(facts: DataFrame) -> DataFrame:
    """Summarise the size, value, margin and dates of each order."""
    metrics = [
        "first_order_date",
        "last_ship_date",
        "line_count",
        "products",
        "customers",
    ]
    metrics += ["sales", "profit", "quantity", "avg_discount", "profit_margin"]
    return summarise(facts, "order_id", metrics).withColumnRenamed(
        "first_order_date", "order_date"
    )


def discount_profitability(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute profitability for each sub-category and discount level.

    Facts are pre-aggregated by product and discount so that best-sellers don't skew the join.
    """
    agg_exprs = [
        *measures("line_count"),
        count_if(col("profit") < 0).alias("loss_lines"),
        *measures("sales", "profit", "quantity"),
    ]
    product_totals = facts.groupBy("product_id", "discount").agg(*agg_exprs)
    measure_types = product_totals.drop("product_id", "discount").dtypes
    sum_exprs = [
        F.sum(name).cast(data_type).alias(name) for name, data_type in measure_types
    ]
    return (
        product_totals.join(products, "product_id")
        .groupBy(*PRODUCT_CATEGORY_COLUMNS, "discount")
        .agg(*sum_exprs, *measures("profit_margin"))
    )


def shipping_lead_times(facts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Summarise the days from order to shipment for each month and ship mode.

    Quantiles are exact and are computed from a histogram with one row per lead time.
    """
    group_keys = ["start_of_month", "ship_mode"]
    days, line_count = col("days"), col("lines")
    histogram = (
        facts.filter(calendar.covers())
        .groupBy(
            date_attribute("start_of_month"),
            "ship_mode",
            datediff("ship_date", "order_date").alias("days"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(col("ship_date") > calendar.last_day).alias("past_calendar"),
        )
        .withColumns(
            {
                "lines_so_far": F.sum(line_count).over(
                    Window.partitionBy(group_keys).orderBy(days)
                ),
                "all_lines": F.sum(line_count).over(Window.partitionBy(group_keys)),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("lines_so_far") * 100 >= col("all_lines") * percent, days)
        )

    return histogram.groupBy(group_keys).agg(
        F.sum(line_count).alias("line_count"),
        (F.sum(days * line_count) / F.sum(line_count)).alias("avg_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(95).alias("p95_days"),
        F.max(days).alias("max_days"),
        F.sum(when(days < 0, line_count).otherwise(0)).alias("shipped_before_order"),
        F.sum("past_calendar").alias("shipped_past_calendar"),
    )
