"""DuckDB SQL for the KPI queries."""

# Stored facts within the calendar's date range, with month and year columns added.
DATED_FACTS = """(
    SELECT *, cast(date_trunc('month', order_date) AS date) AS start_of_month,
           cast(year(order_date) AS int) AS year
    FROM stored_facts WHERE year(order_date) BETWEEN 2021 AND 2024
)"""
AMOUNT_AGGS = "sum(sales) AS sales, sum(profit) AS profit"
SUM_AGGS = f"{AMOUNT_AGGS}, cast(sum(quantity) AS bigint) AS quantity"
ORDER_COUNT = "count(DISTINCT order_id) AS orders"
CUSTOMER_COUNT = "count(DISTINCT customer_id) AS customers"
PRODUCT_COUNT = "count(DISTINCT product_id) AS products"
BASE_AGGS = f"{SUM_AGGS}, avg(discount) AS avg_discount, {ORDER_COUNT}"
AVG_SALES_PER_ORDER = "sum(sales) / count(DISTINCT order_id) AS avg_sales_per_order"
MARGIN = "sum(profit) / nullif(sum(sales), 0) AS profit_margin"


def growth(name: str) -> str:
    """Build a SQL expression for a measure's year-over-year change, as a fraction."""
    return f"({name} - {name}_ly) / nullif({name}_ly, 0) AS {name}_yoy_pct"


SALES_MONTHLY = f"""
    SELECT start_of_month, year, cast(month(start_of_month) AS int) AS month_number,
           strftime(start_of_month, '%b') AS month_name,
           cast(strftime(start_of_month, '%Y%m') AS int) AS year_month,
           {BASE_AGGS}, {CUSTOMER_COUNT}, {PRODUCT_COUNT}, {MARGIN}
    FROM {DATED_FACTS} GROUP BY start_of_month, year
"""

YOY_MEASURES = ["sales", "profit", "orders", "customers"]
SALES_MONTHLY_YOY = f"""
    SELECT *, {", ".join(map(growth, YOY_MEASURES))},
           profit_margin - profit_margin_ly AS profit_margin_delta
    FROM (
        WITH numbered AS (SELECT *, rank() OVER (ORDER BY year_month) AS n FROM ({SALES_MONTHLY}))
        SELECT this.* EXCLUDE (n),
               {", ".join(f"earlier.{name} AS {name}_ly" for name in [*YOY_MEASURES, "profit_margin"])}
        FROM numbered AS this LEFT JOIN numbered AS earlier ON earlier.n = this.n - 12
    )
"""

MOVING_AVERAGES = ", ".join(
    f"avg({name}) OVER (series ROWS {window_size - 1} PRECEDING) AS {name}_ma{window_size}"
    for name in ("sales", "profit")
    for window_size in (3, 6)
)
SALES_MONTHLY_MA = f"""
    SELECT *, {MOVING_AVERAGES} FROM ({SALES_MONTHLY}) WINDOW series AS (ORDER BY start_of_month)
"""

SEASONALITY = f"""
    SELECT cast(month(order_date) AS int) AS month_number, strftime(order_date, '%b') AS month_name,
           sum(sales) / count(DISTINCT year) AS avg_monthly_sales
    FROM {DATED_FACTS} GROUP BY ALL
"""

LATEST_YOY = f"""
    SELECT start_of_month, COLUMNS('^sales'), COLUMNS('^orders'), COLUMNS('^profit_margin')
    FROM ({SALES_MONTHLY_YOY}) QUALIFY rank() OVER (ORDER BY year_month DESC) <= 20
"""

EARLIEST_MA = f"""
    SELECT start_of_month, COLUMNS('^sales'), COLUMNS('^profit(_ma[36])?$')
    FROM ({SALES_MONTHLY_MA}) QUALIFY rank() OVER (ORDER BY year_month) <= 12
"""

CUSTOMER_SALES = f"""
    SELECT stored_customers.*, {BASE_AGGS}, {PRODUCT_COUNT}, {AVG_SALES_PER_ORDER}, {MARGIN}
    FROM stored_customers JOIN stored_facts USING (customer_id) GROUP BY ALL
"""

PRODUCT_SALES = f"""
    SELECT stored_products.*, {BASE_AGGS}, {CUSTOMER_COUNT}, {AVG_SALES_PER_ORDER}, {MARGIN}
    FROM stored_products JOIN stored_facts USING (product_id) GROUP BY ALL
"""

GEOGRAPHY_SALES = f"""
    SELECT stored_geography.*, {BASE_AGGS}, {CUSTOMER_COUNT}, {MARGIN}
    FROM stored_geography JOIN stored_facts USING (geography_id) GROUP BY ALL
"""

# Queries using these expressions must define a ``best_first`` window that orders all rows.
SALES_SHARES = """
    sales / nullif(sum(sales) OVER (), 0) AS sales_share,
    sum(sales) OVER best_first / nullif(sum(sales) OVER (), 0) AS cum_sales_share
"""
CUSTOMER_SALES_RANKED = f"""
    SELECT *, rank() OVER best_first AS customer_rank, count(*) OVER () AS total_customers,
           sum(sales) OVER () AS total_sales, {SALES_SHARES},
           cume_dist() OVER best_first AS customer_pct_rank
    FROM ({CUSTOMER_SALES}) WINDOW best_first AS (ORDER BY sales DESC, customer_id)
"""

TOP_CUSTOMERS_SHARE = f"""
    SELECT max(cum_sales_share) FILTER (5 * customer_rank <= total_customers)
           AS top20pct_customers_sales_share
    FROM ({CUSTOMER_SALES_RANKED})
"""

PUBLISH_SEMANTIC_VIEWS = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count, {aggs} FROM ({query})"
    for view, query, aggs in [
        ("v_sales_monthly", SALES_MONTHLY, AMOUNT_AGGS),
        ("v_sales_monthly_yoy", SALES_MONTHLY_YOY, AMOUNT_AGGS),
        ("v_sales_monthly_ma", SALES_MONTHLY_MA, AMOUNT_AGGS),
        ("v_seasonality_avg_monthly_sales", SEASONALITY, "NULL, NULL"),
        ("v_customer_sales", CUSTOMER_SALES, AMOUNT_AGGS),
        ("v_customer_sales_ranked", CUSTOMER_SALES_RANKED, AMOUNT_AGGS),
        ("v_kpi_top20pct_customers_sales_share", TOP_CUSTOMERS_SHARE, "NULL, NULL"),
        ("v_product_sales", PRODUCT_SALES, AMOUNT_AGGS),
        ("v_geography_sales", GEOGRAPHY_SALES, AMOUNT_AGGS),
    ]
)
