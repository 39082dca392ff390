"""Constraint checks, audits and reconciliations for a delivery and the existing warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tallyhouse.operators import integrity, quality, screening
from tallyhouse.operators.dimensions import dim_customer, dim_date, place_is_complete
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.staging import type_sales
from tallyhouse.plans import adopt, views
from tallyhouse.queries import kpis
from tallyhouse.schema import GEOGRAPHY_COLUMNS, REQUIRED_COLUMNS, SEMANTIC
from tallyhouse.sources.dataset import Dataset


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in a delivery's candidate customer and fact rows."""
    raw = Dataset(spark, data_dir).raw
    candidates = [
        ("dim_customer", dim_customer(raw), "customer_id"),
        ("fact_sales", type_sales(raw).filter(place_is_complete()), "row_id"),
    ]
    return union_by_name(
        *(
            integrity.primary_key_violations(df, [key]).selectExpr(
                f"'{table}' AS table_name",
                f"cast({key} AS string) AS key_value",
                "row_count",
            )
            for table, df, key in candidates
        )
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate locations in the geography dimension and duplicate products within an order."""
    dataset = Dataset(spark, data_dir)
    rules = [
        ("place", dataset.geography, GEOGRAPHY_COLUMNS),
        ("order_product", dataset.raw, ["order_id", "product_id"]),
    ]
    return union_by_name(
        *(
            integrity.unique_violations(df, key_columns).select(
                lit(rule_name).alias("rule_name"),
                concat_ws("|", *key_columns).alias("key_values"),
                "row_count",
            )
            for rule_name, df, key_columns in rules
        )
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of a delivery's candidate fact rows."""
    candidates = type_sales(Dataset(spark, data_dir).raw).filter(place_is_complete())
    return integrity.not_null_violations(candidates, REQUIRED_COLUMNS)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing facts that reference a missing customer, product, geography or order date."""
    return integrity.orphaned_facts(Dataset(spark, data_dir).star)


def duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row IDs that occur more than once in a delivery."""
    return quality.duplicate_row_ids(type_sales(Dataset(spark, data_dir).raw))


def rows_not_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that are missing from the fact table."""
    dataset = Dataset(spark, data_dir)
    return quality.rows_not_loaded(type_sales(dataset.raw), dataset.facts)


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a delivery's duplicate row IDs and its rows missing from the fact table."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_counts(type_sales(dataset.raw), dataset.facts)


def missing_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source locations with no match in the geography dimension, with their line counts."""
    dataset = Dataset(spark, data_dir)
    return quality.missing_geography(dataset.raw, dataset.geography)


def dim_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date with its attributes, fact row count and sales."""
    return quality.date_coverage(Dataset(spark, data_dir).facts, dim_date(spark))


def source_kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly KPIs of the source data with those of a warehouse loaded from it."""
    return quality.source_kpi_reconciliation(
        screening.screen(Dataset(spark, data_dir).raw)
    )


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, calendar bounds, key and geography coverage and headline KPIs in one row."""
    dataset = Dataset(spark, data_dir)
    return quality.warehouse_validation(dataset.raw, dataset.star, dim_date(spark))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact totals, each grain's totals and the row counts of both audit views.

    The audit views stay registered as temp views so the offending rows can be inspected.
    """
    warehouse = adopt.open_in_place(Dataset(spark, data_dir), with_dates=True)
    views.publish_grain_views(warehouse)
    views.publish_audit_views(warehouse)
    views.register_temp_views(
        warehouse, SEMANTIC, [views.DUPLICATE_ROW_IDS_VIEW, views.ROWS_NOT_LOADED_VIEW]
    )
    return views.audit(warehouse)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staging and fact table row counts."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_row_counts(dataset.raw, dataset.facts)


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four dimensions."""
    return quality.dimension_counts(Dataset(spark, data_dir).star, dim_date(spark))


def fact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate fact rows as total rows minus distinct row IDs."""
    return quality.fact_duplicate_count(Dataset(spark, data_dir).facts)


def kpi_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, profit, orders and active customers."""
    return quality.kpi_checkpoint(Dataset(spark, data_dir).facts)


def post_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count, total sales and total profit."""
    return quality.post_load_totals(Dataset(spark, data_dir).facts)


def reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly view's totals with the fact table totals."""
    view = kpis.sales_monthly(spark, data_dir)
    return quality.reconcile(Dataset(spark, data_dir).facts, view, "monthly")


def reconcile_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer view's totals with the fact table totals."""
    view = kpis.customer_sales(spark, data_dir)
    return quality.reconcile(Dataset(spark, data_dir).facts, view, "customer")


def reconcile_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product view's totals with the fact table totals."""
    view = kpis.product_sales(spark, data_dir)
    return quality.reconcile(Dataset(spark, data_dir).facts, view, "product")


def reconcile_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the geography view's totals with the fact table totals."""
    view = kpis.geography_sales(spark, data_dir)
    return quality.reconcile(Dataset(spark, data_dir).facts, view, "geography")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer view's row count, total sales and total profit."""
    return quality.grain_totals(kpis.customer_sales(spark, data_dir), "customer")


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product view's row count, total sales and total profit."""
    return quality.grain_totals(kpis.product_sales(spark, data_dir), "product")


def geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography view's row count, total sales and total profit."""
    return quality.grain_totals(kpis.geography_sales(spark, data_dir), "geography")
