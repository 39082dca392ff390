"""Queries that cast and profile raw order lines and build dimensions and facts from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import dimensions, screening, staging
from tallyhouse.plans.reporting import log
from tallyhouse.sources.dataset import Dataset


def type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw IDs, dates and amounts, and log the number of unparseable lines dropped."""
    raw_df = Dataset(spark, data_dir).raw
    if dropped_count := staging.parse_lines(raw_df).filter("unreadable").count():
        log.warning(
            "Left out %d unreadable lines; cast_violations lists their values",
            dropped_count,
        )
    return staging.type_sales(raw_df)


def cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that can't be cast to its target type."""
    return staging.cast_violations(Dataset(spark, data_dir).raw)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw data's row counts, date ranges and sales for review before loading."""
    raw_df = Dataset(spark, data_dir).raw
    return staging.staging_profile(raw_df, staging.type_sales(raw_df))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and the minimum and maximum order date strings."""
    return staging.profile_raw(Dataset(spark, data_dir).raw)


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and ship date ranges after shifting to reporting years."""
    return staging.profile_dates(staging.type_sales(Dataset(spark, data_dir).raw))


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and total sales of the typed lines."""
    return staging.profile_sales(staging.type_sales(Dataset(spark, data_dir).raw))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer records in the raw data, including conflicting ones."""
    return dimensions.dim_customer(Dataset(spark, data_dir).raw)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical record for each product in the raw data."""
    return dimensions.dim_product(Dataset(spark, data_dir).raw)


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations in the raw data, with surrogate keys starting at 1."""
    return dimensions.dim_geography(Dataset(spark, data_dir).raw)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the typed lines, looking up keys in the stored geography dimension."""
    dataset = Dataset(spark, data_dir)
    return dimensions.fact_sales(staging.type_sales(dataset.raw), dataset.geography)


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked records of each product ID that has conflicting attributes."""
    return dimensions.product_name_conflicts(Dataset(spark, data_dir).raw)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line that a full load excludes from the fact table, with the reason."""
    rejects_df = screening.get_full_load_rejects(
        screening.screen(Dataset(spark, data_dir).raw)
    )
    return rejects_df.select(
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "sales",
        "reason",
    )
