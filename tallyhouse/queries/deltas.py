"""Queries for the rows an insert-only refresh would add and the updates it would ignore."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import changes, dimensions
from tallyhouse.operators.staging import type_sales
from tallyhouse.sources.dataset import Dataset


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming customers that are not yet in the customer dimension."""
    data = Dataset(spark, data_dir)
    return dimensions.new_customers(data.raw, data.customers)


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical record for each incoming product not yet in the product dimension."""
    data = Dataset(spark, data_dir)
    return dimensions.new_products(data.raw, data.products)


def new_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming geographies not yet in the dimension, with new surrogate keys."""
    data = Dataset(spark, data_dir)
    return dimensions.new_geographies(data.raw, data.geography)


def new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for new lines, with keys looked up in existing and new geographies."""
    data = Dataset(spark, data_dir)
    return dimensions.new_facts(
        type_sales(data.raw), data.star, new_geographies(spark, data_dir)
    )


def ignored_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming corrections to existing facts, with their sales and profit deltas."""
    data = Dataset(spark, data_dir)
    return changes.ignored_fact_changes(type_sales(data.raw), data.facts)


def ignored_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming customer and product attributes that differ from the stored values."""
    data = Dataset(spark, data_dir)
    return changes.ignored_dimension_changes(data.raw, data.customers, data.products)
