"""Trend and seasonality models per sub-category: a fitted baseline and a sales forecast."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.functions.dates import date_attribute
from tallyhouse.functions.measures import measures, sum_or_zero
from tallyhouse.models.raking import rake
from tallyhouse.schema import CALENDAR, PRODUCT_CATEGORY_COLUMNS, TOTAL_TYPE, Calendar
from tallyhouse.sources.scratch import keep

MONTH_NUMBERS = range(1, 13)

# Smoothing windows as (month offsets, line count at which the window's share gets 50% weight).
NARROWING_SPANS = [([-1, 0, 0, 1], 150), ([0], 10_000)]


def seasonal_baseline_fit(
    facts: DataFrame, products: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare each sub-category's positive monthly sales to a fitted year level * month factor.

    Facts are aggregated by month first, so each fitted series has at most one row per month.
    """
    monthly_sales = _aggregate_monthly_sales(facts, products, calendar)
    monthly_sales = monthly_sales.filter("known AND sales > 0").drop(
        "known", "line_count"
    )

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        sales = series["sales"].to_numpy(float)
        levels, factors = rake(
            series["year"].to_numpy(), series["month_number"].to_numpy(), sales
        )
        return series.assign(expected_sales=levels * factors)

    schema = f"{monthly_sales.schema.toDDL()}, expected_sales double"
    fitted = monthly_sales.groupBy(PRODUCT_CATEGORY_COLUMNS).applyInPandas(fit, schema)
    return fitted.withColumn("sales_ratio", col("sales") / col("expected_sales"))


def monthly_sales_forecast(
    facts: DataFrame, products: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Forecast monthly sales per sub-category for the calendar's last year from prior years.

    The forecast is top-down: it predicts total sales first, where trend and seasonality are least
    noisy, then allocates them by each sub-category's monthly share. Months with no facts are
    treated as missing data rather than zero demand.
    """
    year = calendar.last_day.year
    monthly_sales = keep(_aggregate_monthly_sales(facts, products, calendar))

    is_training = col("year") < year
    known_sales = sum_or_zero(F.sum(when(col("known"), col("sales"))))
    totals = (
        monthly_sales.filter(is_training)
        .groupBy("year", "month_number")
        .agg(known_sales)
    )
    years, months, sales = (
        np.array(sorted(totals.collect()), dtype=float).reshape(-1, 3).T
    )
    total_forecast = lit(_forecast_business(year - years, months, sales))
    shares = _monthly_shares(
        [float(sales[months == month].sum()) for month in MONTH_NUMBERS]
    )

    series = (
        monthly_sales.filter("known")
        .groupBy(PRODUCT_CATEGORY_COLUMNS)
        .agg(
            _sales_by_month(is_training).cast("array<double>").alias("history"),
            F.sum(when(is_training, col("line_count"))).alias("lines"),
            _sales_by_month(col("year") == year).alias("actual_sales"),
            _sales_by_month(col("year") == year - 1).alias("sales_ly"),
        )
    )
    forecasts = arrays_zip(
        lit([date(year, month, 1) for month in MONTH_NUMBERS]).alias("start_of_month"),
        "actual_sales",
        "sales_ly",
        zip_with(shares, total_forecast, lambda share, total: share * total).alias(
            "forecast_sales"
        ),
    )
    return series.filter("lines > 0").select(
        *PRODUCT_CATEGORY_COLUMNS, inline(forecasts)
    )


def _forecast_business(
    ages: np.ndarray, months: np.ndarray, sales: np.ndarray
) -> list[float]:
    """Forecast total sales for each month of the year from observations ``ages`` years old.

    The growth rate is the median over all same-month pairs (the seasonal Theil-Sen slope). Each
    month's forecast is the median of its growth-adjusted history, so both are robust to an outlier.
    """
    positive_obs = [obs for obs in zip(ages, months, sales) if obs[-1] > 0]
    slopes = [
        np.log(sales_b / sales_a) / (age_a - age_b)
        for (age_a, month_a, sales_a), (age_b, month_b, sales_b) in combinations(
            positive_obs, 2
        )
        if month_a == month_b
    ]
    adjusted = sales.clip(min=0) * np.exp(np.median(slopes or [0]) * ages)
    fallback = list(adjusted) or [0]
    return [
        float(np.median(list(adjusted[months == month]) or fallback))
        for month in MONTH_NUMBERS
    ]


def _monthly_shares(monthly_totals: list[float]) -> Column:
    """Estimate a series' share of total sales for each month of the year from its ``history``.

    Starts from the annual share, then blends in the share of the surrounding months and of the
    month itself. The more ``lines`` a series has, the more weight these narrower windows get.
    """

    def estimate_share(month: Column) -> Column:
        def get_window_share(offsets: list[int]) -> Column:
            series_sales, total_sales = (
                sum(sales[pmod(month + offset, 12)] for offset in offsets)
                for sales in (col("history"), lit(monthly_totals))
            )
            return try_divide(series_sales, total_sales)

        share = coalesce(get_window_share(list(range(12))), lit(0.0))
        for offsets, half_weight_lines in NARROWING_SPANS:
            weight = col("lines") / (col("lines") + half_weight_lines)
            share = coalesce(
                weight * get_window_share(offsets) + (1 - weight) * share, share
            )
        return greatest(share, lit(0.0))

    return transform(sequence(lit(0), lit(11)), estimate_share)


def _aggregate_monthly_sales(
    facts: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum sales and line counts by sub-category and month; ``known`` is null for unknown products.

    Facts are pre-aggregated by product and month, so best-selling products don't skew the join.
    """
    month_columns = ["year", "month_number"]
    product_lookup = products.select(
        "product_id", *PRODUCT_CATEGORY_COLUMNS, lit(True).alias("known")
    )
    return (
        facts.filter(calendar.covers())
        .groupBy("product_id", *map(date_attribute, month_columns))
        .agg(*measures("sales", "line_count"))
        .join(product_lookup, "product_id", "left")
        .groupBy(*PRODUCT_CATEGORY_COLUMNS, *month_columns, "known")
        .agg(
            F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _sales_by_month(condition: Column) -> Column:
    """Aggregate the rows matching ``condition`` into an array of sales by month of the year."""
    sales = (
        when(condition & (col("month_number") == n), col("sales"))
        for n in MONTH_NUMBERS
    )
    return array(*(sum_or_zero(F.sum(amount)) for amount in sales))
