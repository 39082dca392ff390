"""Approximate KPIs and profiles, for when exact distinct counts and ranks are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import estimates
from tallyhouse.plans.marts import write_reach_summaries
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with approximate distinct order, customer and product counts."""
    return estimates.monthly_distincts(Dataset(spark, data_dir).facts)


def approx_customer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and merge them into customer reach by category over longer periods."""
    data = Dataset(spark, data_dir)
    summaries = write_reach_summaries(
        Warehouse.scratch(spark), data.facts, data.products
    )
    return estimates.reach_rollup(summaries)


def approx_top_customers_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales share and spend threshold of the top 20% of customers."""
    data = Dataset(spark, data_dir)
    return estimates.top_customers_share(data.facts, data.customers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by year and segment."""
    data = Dataset(spark, data_dir)
    return estimates.order_value_quantiles(data.facts, data.customers)


def approx_staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging columns: nulls, empty strings, max length and approximate distinct count."""
    return estimates.column_profile(Dataset(spark, data_dir).raw)
