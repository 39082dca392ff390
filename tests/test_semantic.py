"""Tests for KPI definitions against hand-calculated results, and for the published views."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import quality, semantic
from tallyhouse.plans import views
from tallyhouse.plans.full_load import full_load
from tallyhouse.plans.refresh import incremental_load
from tallyhouse.queries import audits, kpis
from tallyhouse.schema import DIM_CUSTOMER
from tests.support import delivery, facts, create_dataframe, line, collect_sorted_rows


def month(offset):
    """Return the first day of the month that is `offset` months after January 2021."""
    return date(2021 + offset // 12, 1 + offset % 12, 1)


def rank_customer_sales(spark, sales):
    customers = [{"customer_id": f"C{i:02}"} for i in range(len(sales))]
    facts_df = facts(
        spark,
        *(customer | {"sales": amount} for customer, amount in zip(customers, sales)),
    )
    totals_df = semantic.customer_sales(
        facts_df, create_dataframe(spark, customers, DIM_CUSTOMER.types)
    )
    return semantic.customer_sales_ranked(totals_df)


def test_prior_year_lag_shifts_after_missing_month(spark):
    facts_df = facts(
        spark, *({"order_date": month(n), "sales": n + 1} for n in range(14) if n != 5)
    )
    yoy_df = semantic.sales_monthly_yoy(semantic.sales_monthly(facts_df))
    assert collect_sorted_rows(yoy_df, "start_of_month", "sales_ly")[-2:] == [
        (month(12), None),
        (month(13), 1),
    ]


def test_yoy_growth_is_fraction_with_signed_denominator(spark):
    prior_rows = [
        {"order_date": month(0), "order_id": order_id, "sales": 0, "profit": -5}
        for order_id in "ab"
    ]
    current_rows = [
        {"order_id": order_id, "profit": profit}
        for order_id, profit in zip("abc", (3, 3, 4))
    ]
    yoy_df = semantic.sales_monthly_yoy(
        semantic.sales_monthly(facts(spark, *prior_rows, *current_rows)), 1
    )
    growth_columns = [
        "sales_yoy_pct",
        "profit_yoy_pct",
        "orders_yoy_pct",
        "profit_margin_delta",
    ]
    assert collect_sorted_rows(yoy_df.filter("year = 2022"), *growth_columns) == [
        (None, -2.0, 0.5, None)
    ]


def test_moving_averages_use_partial_windows_at_series_start(spark):
    facts_df = facts(
        spark, *({"order_date": month(n), "sales": 10 * n + 10} for n in range(4))
    )
    averages_df = semantic.sales_monthly_ma(semantic.sales_monthly(facts_df))
    assert collect_sorted_rows(averages_df, "sales_ma3", "sales_ma6") == [
        (10, 10),
        (15, 15),
        (20, 20),
        (30, 25),
    ]


def test_tied_customers_are_ranked_by_id(spark):
    ranked_df = rank_customer_sales(spark, [5, 40, 10, 40, 5])
    assert collect_sorted_rows(
        ranked_df, "customer_rank", "customer_id", "cum_sales_share"
    ) == [
        (1, "C01", 0.4),
        (2, "C03", 0.8),
        (3, "C02", 0.9),
        (4, "C00", 0.95),
        (5, "C04", 1.0),
    ]


@pytest.mark.parametrize(
    ("sales", "fraction", "share"),
    [
        ([1] * 4, "0.2", None),
        ([1] * 9, "0.2", 1 / 9),
        ([1] * 10, "0.2", 0.2),
        ([1] * 100, "0.29", 0.29),
        ([5, -5, 0, 0, 0], "0.2", None),
        ([19] + [-1] * 9, "0.2", 1.9),
    ],
)
def test_top_customers_share(spark, sales, fraction, share):
    result_df = semantic.top_customers_share(
        rank_customer_sales(spark, sales), Decimal(fraction)
    )
    assert collect_sorted_rows(result_df) == [(share,)]


def test_reconciling_empty_facts_returns_null_sums_and_zero_counts(spark):
    empty_df = facts(spark)
    monthly_df = semantic.sales_monthly(empty_df)
    assert collect_sorted_rows(quality.reconcile(empty_df, monthly_df, "monthly")) == [
        (None,) * 4
    ]
    assert collect_sorted_rows(quality.reconcile_row_counts(empty_df, empty_df)) == [
        (0, 0)
    ]


def test_views_reflect_later_loads_and_can_be_republished(spark, warehouse):
    def get_sales_totals():
        totals_df = views.compute_view_totals(
            warehouse, ["v_sales_monthly_yoy", "v_customer_sales_ranked"]
        )
        return {row.sales for row in totals_df.collect()}

    views.publish_views(warehouse)
    assert get_sales_totals() == {None}
    full_load(warehouse, delivery(spark, line(1)))
    assert get_sales_totals() == {10}
    incremental_load(
        warehouse, delivery(spark, line(2, customer_id="C2", order_date="1/1/2017"))
    )
    assert get_sales_totals() == {20}
    views.publish_views(warehouse)
    assert get_sales_totals() == {20}


def test_queries_register_views_with_unprefixed_names(spark, awkward_dir):
    kpis.publish_semantic_views(spark, awkward_dir)
    assert spark.table("dim_date").count() == 1461
    assert (
        spark.table("v_sales_monthly").count()
        == kpis.sales_monthly(spark, awkward_dir).count()
    )
    audit = audits.data_quality_audit(spark, awkward_dir).first()
    assert (
        spark.table("v_dq_duplicate_row_ids").count()
        == audit.duplicate_row_id_count
        > 0
    )
