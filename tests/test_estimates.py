"""Tests that approximate aggregations are within tolerance of the exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators import estimates as operators
from tallyhouse.queries import estimates, kpis_sql
from tests.support import (
    facts,
    to_decimal,
    collect_sorted_rows,
    run_sql,
    read_parquet_rows,
)


def approx_estimate(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def is_near_rank(value, sorted_values, rank):
    """Return whether a value occurs in a sorted list within tolerance of a 1-based rank."""
    tolerance = 0.005 * len(sorted_values) + 1
    return any(
        candidate == value and abs(i - rank) <= tolerance
        for i, candidate in enumerate(sorted_values, 1)
    )


def test_monthly_distinct_counts(spark, data_dir):
    monthly_rows = run_sql(data_dir, kpis_sql.SALES_MONTHLY).to_pylist()
    expected_by_month = {month["start_of_month"]: month for month in monthly_rows}
    for row in estimates.approx_monthly_distincts(spark, data_dir).collect():
        expected = expected_by_month.pop(row.start_of_month)
        assert (row.sales, row.profit) == (expected["sales"], expected["profit"])
        for metric in ("orders", "customers", "products"):
            assert 1 <= row[f"approx_{metric}"] == approx_estimate(expected[metric])
    assert not expected_by_month


def test_customer_reach(spark, data_dir):
    query = f"""
        SELECT category, period_type,
               if(period_type = 'all', DATE '2021-01-01',
                  cast(date_trunc(replace(period_type, 'all', 'year'), order_date) AS date)),
               sum(sales) AS sales, count(DISTINCT customer_id) AS customers
        FROM (
            SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_type
            FROM {kpis_sql.DATED_FACTS} JOIN stored_products USING (product_id)
        )
        GROUP BY ALL
    """
    expected = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    actual = estimates.approx_customer_reach_rollup(spark, data_dir).collect()
    assert {row[:-1]: row[-1] for row in actual} == approx_estimate(
        {row[:-1]: row[-1] for row in expected}
    )


def test_top_customers_share(spark, data_dir):
    customer_sales = sorted(
        run_sql(data_dir, kpis_sql.CUSTOMER_SALES)["sales"].to_pylist(), reverse=True
    )
    result = estimates.approx_top_customers_share(spark, data_dir).first()
    top_n = len(customer_sales) // 5
    assert (result.total_customers, result.total_sales) == (
        len(customer_sales),
        sum(customer_sales),
    )
    assert is_near_rank(result.cutoff_sales, customer_sales, top_n)
    assert result.approx_share == pytest.approx(
        float(sum(customer_sales[:top_n]) / sum(customer_sales)), abs=0.01
    )


@pytest.mark.parametrize("customers", [4, 5, 9, 200_000])
def test_top_customers_share_limits_ties_to_top_quintile(spark, customers):
    sales_df = spark.range(customers).selectExpr(
        "id AS customer_id", "cast(if(id = 0, 1000, 7) AS decimal(18,4)) AS sales"
    )
    share = (
        operators.top_customers_share(sales_df, sales_df.select("customer_id"))
        .first()
        .approx_share
    )
    expected = (993 + 7 * (customers // 5)) / (993 + 7 * customers)
    assert share == (pytest.approx(expected) if customers >= 5 else None)


def test_order_value_quantiles(spark, data_dir):
    query = f"""
        SELECT year, segment, list(sales ORDER BY sales) AS sums
        FROM (
            SELECT year, segment, order_id, sum(sales) AS sales
            FROM {kpis_sql.DATED_FACTS} JOIN stored_customers USING (customer_id) GROUP BY ALL
        )
        GROUP BY ALL
    """
    groups = run_sql(data_dir, query).to_pylist()
    expected_by_group = {
        (group["year"], group["segment"]): group["sums"] for group in groups
    }
    for row in estimates.approx_order_value_quantiles(spark, data_dir).collect():
        order_values = expected_by_group.pop((row.year, row.segment))
        assert row.orders == len(order_values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in operators.ORDER_QUANTILES.items():
            assert is_near_rank(row[name], order_values, quantile * len(order_values))
    assert not expected_by_group


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amount = to_decimal("99999999999999.9997")
    customers_df = spark.createDataFrame([("C1", "Trade")], ["customer_id", "segment"])
    result_df = operators.order_value_quantiles(
        facts(spark, {"sales": amount}), customers_df
    )
    assert collect_sorted_rows(result_df, "p50", "p99") == [(amount, amount)]


def test_column_profile(spark, data_dir):
    lines = read_parquet_rows(data_dir, "sales_raw")
    profile = estimates.approx_staging_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(lines[0])
    for name, null_count, empty_count, max_length, distinct_count in profile:
        non_null = [line[name] for line in lines if line[name] is not None]
        assert (null_count, empty_count) == (
            len(lines) - len(non_null),
            non_null.count(""),
        )
        assert (max_length, distinct_count) == (
            max(map(len, non_null)),
            approx_estimate(len(set(non_null))),
        )


def test_approx_distinct_handles_high_cardinality_empty_strings_and_nulls(spark):
    columns = {"many": F.col("id").cast("string"), "empty": lit(""), "null": lit(None)}
    df = spark.range(500_000).select(
        *(col.cast("string").alias(name) for name, col in columns.items())
    )
    counts = dict(
        collect_sorted_rows(
            operators.column_profile(df), "column_name", "approx_distinct"
        )
    )
    assert counts == {"many": approx_estimate(500_000), "empty": 1, "null": 0}
