"""DuckDB reference SQL for the audit queries."""

from tallyhouse.queries import kpis_sql
from tallyhouse.queries.staging_sql import (
    BUILD_DIM_CUSTOMER,
    FULL_LOAD_VALIDATION_CTES,
    GEOGRAPHY_COLUMNS,
    TYPED_CTES,
)


def combine_summaries_sql(*summaries: str) -> str:
    """Build SQL that combines the columns of several single-row queries into one row."""
    return "FROM " + " POSITIONAL JOIN ".join(f"({summary})" for summary in summaries)


def count_sql(relation: str, alias: str) -> str:
    """Build SQL that returns the row count of ``relation`` as ``alias``."""
    return f"SELECT count(*) AS {alias} FROM {relation}"


def _totals_sql(query: str, grain: str) -> str:
    return f"""
        SELECT count(*) AS {grain}_rows, sum(sales) AS {grain}_sales, sum(profit) AS {grain}_profit
        FROM ({query})
    """


PRIMARY_KEY_VIOLATIONS = f"""
    WITH {TYPED_CTES}
    SELECT *, count(*) AS row_count
    FROM (
        SELECT 'dim_customer' AS table_name, customer_id AS key_value FROM ({BUILD_DIM_CUSTOMER})
        UNION ALL SELECT 'fact_sales', cast(row_id AS varchar) FROM typed WHERE complete
    )
    GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL
"""

UNIQUE_VIOLATIONS = f"""
    SELECT rule_name, array_to_string(parts, '|') AS key_values, count(*) AS row_count
    FROM (
        SELECT 'place' AS rule_name, [{GEOGRAPHY_COLUMNS}] AS parts FROM stored_geography
        UNION ALL SELECT 'order_product', [order_id, product_id] FROM sales_raw
    )
    WHERE list_count(parts) = len(parts)
    GROUP BY rule_name, parts HAVING row_count > 1
"""

NOT_NULL_VIOLATIONS = f"""
    WITH {TYPED_CTES}, counts AS (
        SELECT count(*) - count(COLUMNS([
            'row_id', 'order_id', 'order_date', 'ship_date', 'customer_id', 'product_id',
            'sales', 'quantity', 'discount', 'profit'
        ]))
        FROM typed WHERE complete
    )
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT row_id, '{column}' AS column_name, cast({column} AS varchar) AS missing_value
        FROM stored_facts WHERE {column} {orphan_predicate}"""
    for column, orphan_predicate in {
        "customer_id": "NOT IN (SELECT customer_id FROM stored_customers)",
        "product_id": "NOT IN (SELECT product_id FROM stored_products)",
        "geography_id": "NOT IN (SELECT geography_id FROM stored_geography)",
        "order_date": "NOT BETWEEN '2021-01-01' AND '2024-12-31'",
    }.items()
)

DUPLICATE_ROW_IDS = f"""
    WITH {TYPED_CTES} SELECT row_id, count(*) AS row_count FROM typed GROUP BY ALL HAVING row_count > 1
"""

ROWS_NOT_LOADED = f"""
    WITH {TYPED_CTES}
    SELECT row_id, order_id, order_date, customer_id, product_id, sales, profit FROM typed
    WHERE row_id IS NULL OR row_id NOT IN (SELECT row_id FROM stored_facts)
"""

AUDIT_COUNTS = combine_summaries_sql(
    count_sql(f"({DUPLICATE_ROW_IDS})", "duplicate_row_id_count"),
    count_sql(f"({ROWS_NOT_LOADED})", "new_rows_not_loaded_count"),
)

UNMATCHED_LINES = f"sales_raw ANTI JOIN stored_geography USING ({GEOGRAPHY_COLUMNS})"
MISSING_GEOGRAPHY = f"""
    SELECT {GEOGRAPHY_COLUMNS}, count(*) AS line_count, list_count([{GEOGRAPHY_COLUMNS}]) < 5 AS incomplete
    FROM {UNMATCHED_LINES} GROUP BY {GEOGRAPHY_COLUMNS}
"""

CALENDAR_DAYS = (
    "(SELECT DATE '2021-01-01' + cast(range AS int) AS date_key FROM range(1461))"
)
DIM_DATE_COVERAGE = f"""
    SELECT date_key, cast(year(date_key) AS int) AS year,
           cast(month(date_key) AS int) AS month_number, strftime(date_key, '%b') AS month_name,
           cast(quarter(date_key) AS int) AS quarter,
           cast(strftime(date_key, '%Y%m') AS int) AS year_month,
           make_date(year(date_key), month(date_key), 1) AS start_of_month,
           count(row_id) AS fact_rows, coalesce(sum(sales), 0) AS sales
    FROM {CALENDAR_DAYS} LEFT JOIN stored_facts ON order_date = date_key GROUP BY date_key
"""

LOADED_FILTER = "FILTER (reason IS NULL AND complete)"
SOURCE_KPI_RECONCILIATION = f"""
    WITH {TYPED_CTES}, {FULL_LOAD_VALIDATION_CTES}
    SELECT cast(date_trunc('month', order_date) AS date) AS start_of_month,
           sum(sales) AS source_sales, sum(sales) {LOADED_FILTER} AS warehouse_sales,
           sum(profit) AS source_profit, sum(profit) {LOADED_FILTER} AS warehouse_profit,
           count(DISTINCT order_id) AS source_orders,
           count(DISTINCT order_id) {LOADED_FILTER} AS warehouse_orders,
           count(DISTINCT customer_id) AS source_customers,
           count(DISTINCT customer_id) {LOADED_FILTER} AS warehouse_customers
    FROM screened WHERE NOT unreadable GROUP BY ALL
"""

RECONCILE_ROW_COUNTS = combine_summaries_sql(
    count_sql("sales_raw", "staging_rows"), count_sql("stored_facts", "fact_rows")
)
DIMENSION_COUNTS = combine_summaries_sql(
    count_sql("stored_customers", "customer_count"),
    count_sql("stored_products", "product_count"),
    count_sql("stored_geography", "geography_count"),
    count_sql(CALENDAR_DAYS, "date_count"),
)
FACT_DUPLICATE_COUNT = count_sql(
    "(FROM stored_facts QUALIFY row_number() OVER (PARTITION BY row_id) > 1)",
    "duplicate_row_ids",
)
TOTAL_AMOUNTS = "sum(sales) AS total_sales, sum(profit) AS total_profit"
POST_LOAD_TOTALS = f"SELECT count(*) AS fact_rows, {TOTAL_AMOUNTS} FROM stored_facts"
KPI_CHECKPOINT = combine_summaries_sql(
    f"SELECT {TOTAL_AMOUNTS} FROM stored_facts",
    count_sql("(SELECT DISTINCT order_id FROM stored_facts)", "total_orders"),
    count_sql("(SELECT DISTINCT customer_id FROM stored_facts)", "active_customers"),
)
WAREHOUSE_VALIDATION = combine_summaries_sql(
    RECONCILE_ROW_COUNTS,
    DIMENSION_COUNTS,
    "SELECT DATE '2021-01-01' AS min_date, DATE '2024-12-31' AS max_date",
    FACT_DUPLICATE_COUNT,
    count_sql(UNMATCHED_LINES, "missing_geography_matches"),
    KPI_CHECKPOINT,
)

FACT_TOTALS = _totals_sql("FROM stored_facts", "fact")
MONTHLY_TOTALS = _totals_sql(kpis_sql.SALES_MONTHLY, "monthly")
CUSTOMER_TOTALS = _totals_sql(kpis_sql.CUSTOMER_SALES, "customer")
PRODUCT_TOTALS = _totals_sql(kpis_sql.PRODUCT_SALES, "product")
GEOGRAPHY_TOTALS = _totals_sql(kpis_sql.GEOGRAPHY_SALES, "geography")

SELECT_AMOUNT_COLUMNS = "SELECT COLUMNS('_sales$'), COLUMNS('_profit$') "
RECONCILE_MONTHLY = SELECT_AMOUNT_COLUMNS + combine_summaries_sql(
    FACT_TOTALS, MONTHLY_TOTALS
)
RECONCILE_CUSTOMER = SELECT_AMOUNT_COLUMNS + combine_summaries_sql(
    FACT_TOTALS, CUSTOMER_TOTALS
)
RECONCILE_PRODUCT = SELECT_AMOUNT_COLUMNS + combine_summaries_sql(
    FACT_TOTALS, PRODUCT_TOTALS
)
RECONCILE_GEOGRAPHY = SELECT_AMOUNT_COLUMNS + combine_summaries_sql(
    FACT_TOTALS, GEOGRAPHY_TOTALS
)

DATA_QUALITY_AUDIT = (
    "SELECT COLUMNS('_(sales|profit|count)$') "
    + combine_summaries_sql(
        FACT_TOTALS,
        MONTHLY_TOTALS,
        CUSTOMER_TOTALS,
        PRODUCT_TOTALS,
        GEOGRAPHY_TOTALS,
        AUDIT_COUNTS,
    )
)
