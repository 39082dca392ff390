"""Statistical models of warehouse sales, and product entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import clusters, margins, seasonal
from tallyhouse.operators import product_identity
from tallyhouse.sources.dataset import Dataset


def seasonal_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-category's monthly sales with its trend and seasonality baseline."""
    data = Dataset(spark, data_dir)
    return seasonal.seasonal_baseline_fit(data.facts, data.products)


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sub-category's latest calendar year from prior years, alongside actuals."""
    data = Dataset(spark, data_dir)
    return seasonal.monthly_sales_forecast(data.facts, data.products)


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each sub-category and find the break-even discount."""
    data = Dataset(spark, data_dir)
    return margins.discount_margin_fit(data.facts, data.products)


def loss_line_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict loss probability for the latest year's order lines, training on prior years."""
    data = Dataset(spark, data_dir)
    return margins.loss_line_model(data.facts, data.products)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters by spend, order count and discount usage."""
    data = Dataset(spark, data_dir)
    return clusters.customer_clusters(data.facts, data.customers)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of product IDs linked by shared names."""
    data = Dataset(spark, data_dir)
    return product_identity.product_identity_groups(data.raw, data.products)


def product_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify names that share a product ID as spelling variants to merge or distinct products."""
    data = Dataset(spark, data_dir)
    return product_identity.resolve_product_names(data.raw, data.products)
