"""Publish the typed view, KPI views and audit views to the catalog.

Views are stored as SQL over table names. They are not materialized, so they reflect later loads
and any dates added to the date dimension.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators import quality, semantic, staging
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.plans.tables import LANDING
from tallyhouse.schema import (
    DIM_DATE,
    FACT_SALES,
    SEMANTIC,
    STAGING,
    STAR_TABLES,
    TOTAL_TYPE,
)
from tallyhouse.sources.warehouse import Warehouse

# Public view names that dashboards and SQL users depend on.
TYPED_VIEW = "v1_fact_sales_typed"
MONTHLY_YOY_VIEW = "v_sales_monthly_yoy"
MONTHLY_MA_VIEW = "v_sales_monthly_ma"
SEASONALITY_VIEW = "v_seasonality_avg_monthly_sales"
RANKED_CUSTOMERS_VIEW = "v_customer_sales_ranked"
TOP_CUSTOMERS_SHARE_VIEW = "v_kpi_top20pct_customers_sales_share"
GRAIN_VIEWS = {
    "monthly": "v_sales_monthly",
    "customer": "v_customer_sales",
    "product": "v_product_sales",
    "geography": "v_geography_sales",
}
DUPLICATE_ROW_IDS_VIEW = "v_dq_duplicate_row_ids"
ROWS_NOT_LOADED_VIEW = "v_dq_new_rows_not_loaded"
AUDIT_COUNT_VIEWS = {
    "duplicate_row_id_count": DUPLICATE_ROW_IDS_VIEW,
    "new_rows_not_loaded_count": ROWS_NOT_LOADED_VIEW,
}


def publish_typed_view(warehouse: Warehouse) -> str:
    """Publish the typed view over the landing table, and return its name."""
    query = staging.type_sales.sql(warehouse.open(LANDING), warehouse.calendar)
    return warehouse.publish(STAGING, TYPED_VIEW, query)


def publish_grain_views(warehouse: Warehouse) -> dict[str, str]:
    """Publish the monthly, customer, product and geography KPI views, and return their names."""
    customers, products, geography, facts = map(warehouse.open, STAR_TABLES)
    queries = {
        "monthly": semantic.sales_monthly.sql(facts, warehouse.open(DIM_DATE)),
        "customer": semantic.customer_sales.sql(facts, customers),
        "product": semantic.product_sales.sql(facts, products),
        "geography": semantic.geography_sales.sql(facts, geography),
    }
    return {
        grain: warehouse.publish(SEMANTIC, GRAIN_VIEWS[grain], query)
        for grain, query in queries.items()
    }


def publish_kpi_views(warehouse: Warehouse) -> list[str]:
    """Publish all nine KPI views in dependency order, and return their unqualified names."""
    grain_views = publish_grain_views(warehouse)
    derived_queries = {
        MONTHLY_YOY_VIEW: semantic.sales_monthly_yoy.sql(grain_views["monthly"]),
        MONTHLY_MA_VIEW: semantic.sales_monthly_ma.sql(grain_views["monthly"]),
        SEASONALITY_VIEW: semantic.seasonality.sql(grain_views["monthly"]),
        RANKED_CUSTOMERS_VIEW: semantic.customer_sales_ranked.sql(
            grain_views["customer"]
        ),
        TOP_CUSTOMERS_SHARE_VIEW: semantic.top_customers_share.sql(
            warehouse.name_in(SEMANTIC, RANKED_CUSTOMERS_VIEW)
        ),
    }
    for view, query in derived_queries.items():
        warehouse.publish(SEMANTIC, view, query)
    return [*GRAIN_VIEWS.values(), *derived_queries]


def publish_audit_views(warehouse: Warehouse) -> None:
    """Publish the typed view and the audit views for duplicate row IDs and rows not loaded."""
    typed = publish_typed_view(warehouse)
    facts = warehouse.open(FACT_SALES)
    warehouse.publish(
        SEMANTIC, DUPLICATE_ROW_IDS_VIEW, quality.duplicate_row_ids.sql(typed)
    )
    warehouse.publish(
        SEMANTIC, ROWS_NOT_LOADED_VIEW, quality.rows_not_loaded.sql(typed, facts)
    )


def publish_views(warehouse: Warehouse) -> None:
    """Publish all twelve views, replacing existing definitions."""
    publish_kpi_views(warehouse)
    publish_audit_views(warehouse)


def register_temp_views(warehouse: Warehouse, layer: str, names: list[str]) -> None:
    """Register temp views so this session can query the given tables or views by unqualified name."""
    for name in names:
        source = warehouse.name_in(layer, name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {source}"
        )


def compute_view_totals(warehouse: Warehouse, views: list[str]) -> DataFrame:
    """Return each KPI view's row count, sales and profit, with null amounts if the view has none."""

    def build_totals_query(view: str) -> str:
        has_amounts = view not in (SEASONALITY_VIEW, TOP_CUSTOMERS_SHARE_VIEW)
        sales, profit = (
            ("sum(sales)", "sum(profit)") if has_amounts else ("NULL", "NULL")
        )
        return f"""
            SELECT '{view}' AS view_name, count(*) AS row_count,
                   cast({sales} AS {TOTAL_TYPE}) AS sales, cast({profit} AS {TOTAL_TYPE}) AS profit
            FROM {warehouse.name_in(SEMANTIC, view)}
        """

    return warehouse.spark.sql(" UNION ALL ".join(map(build_totals_query, views)))


def audit(warehouse: Warehouse) -> DataFrame:
    """Return one row with the fact totals, each published grain view's totals and audit counts."""
    grain_views = {grain: warehouse.view(view) for grain, view in GRAIN_VIEWS.items()}
    return combine_summaries(
        quality.reconcile_grains(warehouse.read(FACT_SALES), grain_views),
        *(
            quality.row_count(warehouse.view(view), name)
            for name, view in AUDIT_COUNT_VIEWS.items()
        ),
    )
