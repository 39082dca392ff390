"""Dashboard, drill-down and time series reports over the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, drilldown, series
from tallyhouse.sources.dataset import Dataset


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs for every combination of year, segment, region and category."""
    return drilldown.dashboard_cube(Dataset(spark, data_dir).star)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals through the geography hierarchy, from postal code to grand total."""
    data = Dataset(spark, data_dir)
    return drilldown.geography_rollup(data.facts, data.geography)


def product_sales_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales, overall and within their category."""
    data = Dataset(spark, data_dir)
    return drilldown.product_sales_ranked(data.facts, data.products)


def top_customers_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales share of the top 20% of customers by year and segment."""
    data = Dataset(spark, data_dir)
    return drilldown.top_customers_share_by_segment(data.facts, data.customers)


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each region and year."""
    return drilldown.top_products_per_region(Dataset(spark, data_dir).star)


def order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, value, margin and dates of each order."""
    return drilldown.order_sales(Dataset(spark, data_dir).facts)


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profit and loss-making lines by sub-category and discount."""
    data = Dataset(spark, data_dir)
    return drilldown.discount_profitability(data.facts, data.products)


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment by month and ship mode."""
    return drilldown.shipping_lead_times(Dataset(spark, data_dir).facts)


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that co-occur in orders, with their lift."""
    return baskets.products_ordered_together(Dataset(spark, data_dir).facts)


def product_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year sales and profit for each product and month."""
    data = Dataset(spark, data_dir)
    return series.product_monthly_yoy(data.facts, data.products)


def state_monthly_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series for each state, with moving averages."""
    data = Dataset(spark, data_dir)
    return series.state_monthly_ma(data.facts, data.geography)


def trailing_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-twelve-month and year-to-date headline KPIs as of each month end."""
    return series.trailing_year_kpis(Dataset(spark, data_dir).facts)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and sales by cohort, defined by the month of first order."""
    return series.customer_cohort_retention(Dataset(spark, data_dir).facts)
