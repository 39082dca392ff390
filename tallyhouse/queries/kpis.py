"""Semantic-layer KPI views over the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import semantic
from tallyhouse.plans import adopt, views
from tallyhouse.schema import CURATED, DIM_DATE, SEMANTIC, STAR_TABLES
from tallyhouse.sources.dataset import Dataset


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, profit, quantity, discount, orders, customers, products and margin."""
    return semantic.sales_monthly(Dataset(spark, data_dir).facts)


def sales_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with prior-year values and year-over-year changes."""
    return semantic.sales_monthly_yoy(sales_monthly(spark, data_dir))


def sales_monthly_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with three- and six-month moving averages of sales and profit."""
    return semantic.sales_monthly_ma(sales_monthly(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sales for each month of the year."""
    return semantic.seasonality(sales_monthly(spark, data_dir))


def latest_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year report for the latest 20 months."""
    return semantic.latest_yoy(sales_monthly_yoy(spark, data_dir))


def earliest_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages for the earliest 12 months."""
    return semantic.earliest_ma(sales_monthly_ma(spark, data_dir))


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profitability per customer."""
    data = Dataset(spark, data_dir)
    return semantic.customer_sales(data.facts, data.customers)


def customer_sales_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales, with individual and cumulative sales shares."""
    return semantic.customer_sales_ranked(customer_sales(spark, data_dir))


def top_customers_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales share of the top 20% of customers."""
    return semantic.top_customers_share(customer_sales_ranked(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profitability and distinct customer count per product."""
    data = Dataset(spark, data_dir)
    return semantic.product_sales(data.facts, data.products)


def geography_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profitability, order count and customer count per geography."""
    data = Dataset(spark, data_dir)
    return semantic.geography_sales(data.facts, data.geography)


def publish_semantic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and nine KPI views as temp views, and total each KPI view via SQL."""
    warehouse = adopt.open_in_place(Dataset(spark, data_dir), with_dates=True)
    view_names = views.publish_kpi_views(warehouse)
    views.register_temp_views(
        warehouse, CURATED, [table.name for table in (*STAR_TABLES, DIM_DATE)]
    )
    views.register_temp_views(warehouse, SEMANTIC, view_names)
    return views.compute_view_totals(warehouse, view_names)
