"""End-to-end pipelines from a folder of CSV exports to published, audited KPIs."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.quality import row_count
from tallyhouse.plans import views
from tallyhouse.plans.full_load import full_load
from tallyhouse.plans.landing import land_exports
from tallyhouse.plans.refresh import incremental_load
from tallyhouse.plans.reporting import log_summary, assert_reconciled
from tallyhouse.plans.tables import FILE_LOG
from tallyhouse.schema import FACT_SALES, SEMANTIC
from tallyhouse.sources.warehouse import Warehouse


def build_warehouse(
    warehouse: Warehouse, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Land the exports, rebuild the star schema, publish and audit the views; return monthly KPIs.

    Rejected files are recorded in the file log and rejected lines are quarantined. Existing data
    is overwritten, unless the warehouse has facts and the exports have no well-formed records. In
    that case, ``NothingLandedError`` is raised and nothing changes.
    """
    has_facts = not warehouse.read(FACT_SALES).isEmpty()
    full_load(
        warehouse, land_exports(warehouse, folder, encoding, require_records=has_facts)
    )
    views.publish_views(warehouse)
    assert_reconciled(log_summary("Audit", views.audit(warehouse)), *views.GRAIN_VIEWS)
    return warehouse.spark.sql(f"""
        SELECT start_of_month, yoy.sales, yoy.profit, yoy.orders, yoy.customers, yoy.profit_margin,
               sales_ly, sales_yoy_pct, sales_ma3
        FROM {warehouse.name_in(SEMANTIC, views.MONTHLY_YOY_VIEW)} AS yoy
        JOIN {warehouse.name_in(SEMANTIC, views.MONTHLY_MA_VIEW)} USING (start_of_month)
    """)


def refresh_warehouse(
    warehouse: Warehouse, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Land the exports, load them incrementally and reconcile the views; return one row of checks.

    Mismatched totals are reported but don't fail the job, since older facts may have no matching
    dimension rows. Dimensions and facts are unchanged on a rerun or if every file is rejected.
    """
    landed = land_exports(warehouse, folder, encoding)
    checks = incremental_load(warehouse, landed)
    views.publish_views(warehouse)
    metrics = combine_summaries(
        row_count(warehouse.read(FILE_LOG).filter("NOT accepted"), "refused_files"),
        row_count(landed, "landed_rows"),
        checks.select("quarantined_lines", "fact_rows"),
        views.audit(warehouse),
    )
    count_cols = [
        "refused_files",
        "landed_rows",
        "quarantined_lines",
        *views.AUDIT_COUNT_VIEWS,
        "fact_rows",
    ]
    return metrics.select(*count_cols, *metrics.drop(*count_cols).columns)
