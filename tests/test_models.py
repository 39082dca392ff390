"""Tests for model fit invariants and accuracy on held-out data."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.models import clusters, margins, seasonal
from tallyhouse.models.raking import rake
from tallyhouse.queries import insights
from tallyhouse.schema import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    facts,
    create_dataframe,
    line,
    to_decimal,
    collect_sorted_rows,
    collect_column_values,
)

YEAR_MONTHS = st.tuples(st.integers(2021, 2024), st.integers(1, 12))


@pytest.fixture
def one_product(spark):
    return create_dataframe(spark, [line(category=None)], DIM_PRODUCT.types)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(YEAR_MONTHS, st.floats(-4, 10), min_size=1))
def test_raking_preserves_marginal_totals(magnitudes):
    rows, columns = np.array(list(magnitudes)).T
    values = 10 ** np.array(list(magnitudes.values()))
    levels, factors = rake(rows, columns, values)
    assert (levels > 0).all() and (factors > 0).all()
    for labels in (rows, columns):
        fitted_totals = np.bincount(labels, levels * factors)
        assert fitted_totals == pytest.approx(np.bincount(labels, values), rel=1e-9)


def test_non_converging_fits_raise_error(spark, awkward_dir):
    with pytest.raises(ArithmeticError, match="did not converge"):
        rake(
            np.array([1, 1, 2]),
            np.array([1, 2, 2]),
            np.array([1.0, 50.0, 3.0]),
            max_steps=1,
        )
    dataset = Dataset(spark, awkward_dir)
    with pytest.raises(ArithmeticError, match="did not converge"):
        clusters.customer_clusters(
            dataset.facts, dataset.customers, starts=1, max_steps=1
        )


def test_baseline_is_multiplicative_and_preserves_year_and_month_totals(
    spark, data_dir
):
    baseline_pdf = (
        insights.seasonal_baseline_fit(spark, data_dir)
        .toPandas()
        .astype({"sales": float})
    )
    assert len(baseline_pdf) and (baseline_pdf.sales > 0).all()
    assert np.allclose(
        baseline_pdf.sales_ratio, baseline_pdf.sales / baseline_pdf.expected_sales
    )
    for _, series in baseline_pdf.groupby(["category", "sub_category"], dropna=False):
        for period_col in ("year", "month_number"):
            totals = series.groupby(period_col)[["sales", "expected_sales"]].sum()
            assert np.allclose(totals.sales, totals.expected_sales, rtol=1e-9, atol=0)
        log_expected = np.log(
            series.pivot(index="month_number", columns="year", values="expected_sales")
        )
        assert (log_expected.diff(axis=1).std().fillna(0) < 1e-9).all()


def test_forecast_beats_seasonal_naive_without_data_leakage(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    forecast_df = insights.monthly_sales_forecast(spark, sample_dir)
    model_error, naive_error = forecast_df.selectExpr(
        "sum(abs(forecast_sales - actual_sales))", "sum(abs(sales_ly - actual_sales))"
    ).first()
    assert model_error < 0.9 * float(naive_error)

    history_df = dataset.facts.filter("year(order_date) < 2024")
    history_only_forecast_df = seasonal.monthly_sales_forecast(
        history_df, dataset.products
    )
    assert collect_sorted_rows(
        history_only_forecast_df.drop("actual_sales")
    ) == collect_sorted_rows(forecast_df.drop("actual_sales"))


def test_forecast_is_robust_to_missing_month_and_outlier(spark, one_product):
    history = [
        {"order_date": date(2021 + year, month, 1), "sales": month * 2**year}
        for year in range(3)
        for month in range(1, 13)
        if (year, month) != (2, 6)
    ]
    outlier = {"order_date": date(2023, 11, 24), "sales": 10**6}
    forecast_df = seasonal.monthly_sales_forecast(
        facts(spark, *history, outlier), one_product
    )
    assert collect_column_values(forecast_df, "forecast_sales") == pytest.approx(
        [8 * n for n in range(1, 13)]
    )


@pytest.mark.parametrize("sales", [[10], [-10], [0, 0], [to_decimal("0.0001"), 10**13]])
def test_forecast_is_finite_and_non_negative(spark, one_product, sales):
    history = (
        {"order_date": date(2021 + n, 5, 1), "sales": x} for n, x in enumerate(sales)
    )
    forecast_df = seasonal.monthly_sales_forecast(facts(spark, *history), one_product)
    values = np.array(collect_column_values(forecast_df, "forecast_sales"))
    assert len(values) == 12 and np.isfinite(values).all() and (values >= 0).all()


def test_constant_margin_has_no_break_even_discount(spark, one_product):
    lines = (
        {
            "discount": to_decimal(n / 10),
            "sales": to_decimal("0.7") * n,
            "profit": to_decimal("0.07") * n,
        }
        for n in range(1, 9)
    )
    fit_df = margins.discount_margin_fit(facts(spark, *lines), one_product)
    assert collect_sorted_rows(fit_df, "intercept", "slope", "break_even_discount") == [
        (0.1, 0.0, None)
    ]


def test_constant_margins_have_exactly_zero_slope(spark):
    products = [{"product_id": str(i), "category": str(i)} for i in range(1, 41)]
    lines = (
        product
        | {
            "discount": to_decimal(n % 7 / 20),
            "sales": 97 * n,
            "profit": unit_profit * n,
        }
        for n in range(1, 30)
        for unit_profit, product in enumerate(products, 1)
    )
    products_df = create_dataframe(spark, products, DIM_PRODUCT.types)
    fit_df = margins.discount_margin_fit(
        facts(spark, *lines).repartition(5), products_df
    )
    assert (
        collect_sorted_rows(fit_df, "slope", "break_even_discount")
        == [(0.0, None)] * 40
    )


def test_loss_model_beats_base_rate_without_target_leakage(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    is_holdout = F.year("order_date") >= 2024
    (base_rate,) = (
        dataset.facts.filter(~is_holdout).selectExpr("avg(int(profit < 0))").first()
    )
    scores_pdf = (
        insights.loss_line_model(spark, sample_dir).toPandas().sort_values("row_id")
    )
    assert len(scores_pdf) == dataset.facts.filter(is_holdout).count()
    assert scores_pdf.loss_probability.between(0, 1).all()
    brier_scores = [
        ((prediction - scores_pdf.is_loss) ** 2).mean()
        for prediction in (scores_pdf.loss_probability, base_rate)
    ]
    assert brier_scores[0] < 0.6 * brier_scores[1]

    altered_df = dataset.facts.withColumn(
        "profit", when(is_holdout, -1).otherwise(col("profit"))
    )
    rescored_pdf = (
        margins.loss_line_model(altered_df, dataset.products)
        .toPandas()
        .sort_values("row_id")
    )
    assert np.allclose(
        rescored_pdf.loss_probability, scores_pdf.loss_probability, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("training", [[], [{}], [{"profit": -1}, {"product_id": "P2"}]])
def test_loss_model_scores_unseen_feature_values(spark, one_product, training):
    unseen_row = {
        "order_date": date(2025, 1, 1),
        "product_id": "P9",
        "discount": 99,
        "quantity": -5,
    }
    scores_df = margins.loss_line_model(
        facts(spark, *training, unseen_row), one_product
    )
    (probability,) = collect_column_values(scores_df, "loss_probability")
    assert 0 <= probability <= 1


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clusters_pdf = insights.customer_clusters(spark, sample_dir).toPandas()
    log_sales = np.log1p(clusters_pdf.sales.astype(float).clip(lower=0))
    features = np.column_stack(
        [log_sales, np.log(clusters_pdf.orders), clusters_pdf.avg_discount]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.cluster_no) == set(range(5))

    centroids = np.array(
        [
            features[clusters_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), clusters_pdf.cluster_no].sum()
        <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("size", [0, 1, 7])
def test_customers_with_identical_features_share_a_cluster(spark, size):
    customers = [{"customer_id": str(i)} for i in range(size)]
    clusters_df = clusters.customer_clusters(
        facts(spark, *customers), create_dataframe(spark, customers, DIM_CUSTOMER.types)
    )
    assert collect_column_values(clusters_df, "cluster_no") == [0] * size
