"""DuckDB SQL for the report queries."""

from tallyhouse.queries.kpis_sql import (
    AMOUNT_AGGS,
    CUSTOMER_COUNT,
    DATED_FACTS,
    MARGIN,
    ORDER_COUNT,
    PRODUCT_SALES,
    PRODUCT_COUNT,
    SALES_SHARES,
    SUM_AGGS,
    MOVING_AVERAGES,
    growth,
)
from tallyhouse.queries.staging_sql import GEOGRAPHY_COLUMNS

HEADLINE_KPIS = f"{AMOUNT_AGGS}, {ORDER_COUNT}, {CUSTOMER_COUNT}, {MARGIN}"
CALENDAR_MONTHS = "(SELECT make_date(2021 + n // 12, 1 + n % 12, 1) AS start_of_month FROM range(48) t(n))"

DASHBOARD_CUBE = f"""
    SELECT cast(grouping(year, segment, region, category) AS int) AS rolled_up,
           year, segment, region, category, {HEADLINE_KPIS}
    FROM {DATED_FACTS}
    JOIN stored_customers USING (customer_id)
    JOIN stored_products USING (product_id)
    JOIN stored_geography USING (geography_id)
    GROUP BY CUBE (year, segment, region, category) HAVING count(*) > 0
"""

GEOGRAPHY_ROLLUP = f"""
    SELECT *, if(depth > 0, sales / nullif(
        sum(sales) OVER (PARTITION BY depth, [{GEOGRAPHY_COLUMNS}][:greatest(depth - 1, 0)]), 0
    ), NULL) AS share_of_parent
    FROM (
        SELECT cast(5 - bit_count(grouping({GEOGRAPHY_COLUMNS})) AS int) AS depth, {GEOGRAPHY_COLUMNS}, {HEADLINE_KPIS}
        FROM stored_facts JOIN stored_geography USING (geography_id)
        GROUP BY ROLLUP ({GEOGRAPHY_COLUMNS}) HAVING count(*) > 0
    )
"""

PRODUCT_SALES_RANKED = f"""
    SELECT product_id, category, sales, rank() OVER best_first AS product_rank,
           rank() OVER (PARTITION BY category ORDER BY sales DESC, product_id) AS category_rank,
           {SALES_SHARES}, cume_dist() OVER best_first AS product_pct_rank
    FROM ({PRODUCT_SALES}) WINDOW best_first AS (ORDER BY sales DESC, product_id)
"""

TOP_CUSTOMERS_SHARE_BY_SEGMENT = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER best_first * 5 <= count(*) OVER market AS is_top,
               sum(sales) OVER best_first / nullif(sum(sales) OVER market, 0) AS share_so_far
        FROM (
            SELECT year, segment, customer_id, sum(sales) AS sales
            FROM {DATED_FACTS} JOIN stored_customers USING (customer_id) GROUP BY ALL
        )
        WINDOW market AS (PARTITION BY year, segment),
               best_first AS (PARTITION BY year, segment ORDER BY sales DESC, customer_id)
    )
    SELECT year, segment, count(*) AS customers, count(*) // 5 AS top_customers,
           sum(sales) AS sales, max(share_so_far) FILTER (is_top) AS top20pct_sales_share
    FROM ranked GROUP BY ALL
"""

TOP_PRODUCTS_PER_REGION = f"""
    SELECT year, country, region,
           cast(rank() OVER (market ORDER BY sales DESC, product_id) AS int) AS product_rank,
           product_id, product_name, sales, profit,
           sales / nullif(sum(sales) OVER market, 0) AS sales_share
    FROM (
        SELECT year, country, region, product_id, product_name, {AMOUNT_AGGS}
        FROM {DATED_FACTS}
        JOIN stored_products USING (product_id)
        JOIN stored_geography USING (geography_id)
        GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY year, country, region)
    QUALIFY product_rank <= 10
"""

ORDER_SALES = f"""
    SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date,
           count(*) AS line_count, {PRODUCT_COUNT}, {CUSTOMER_COUNT}, {SUM_AGGS},
           avg(discount) AS avg_discount, {MARGIN}
    FROM stored_facts GROUP BY ALL
"""

DISCOUNT_PROFITABILITY = f"""
    SELECT category, sub_category, discount, count(*) AS line_count,
           count(*) FILTER (profit < 0) AS loss_lines, {SUM_AGGS}, {MARGIN}
    FROM stored_facts JOIN stored_products USING (product_id) GROUP BY ALL
"""

SHIPPING_LEAD_TIMES = f"""
    SELECT start_of_month, ship_mode, count(*) AS line_count, avg(lead_time) AS avg_days,
           list(lead_time ORDER BY lead_time)[(count(*) + 1) // 2] AS median_days,
           list(lead_time ORDER BY lead_time)[(95 * count(*) + 99) // 100] AS p95_days,
           max(lead_time) AS max_days, count(*) FILTER (lead_time < 0) AS shipped_before_order,
           count(*) FILTER (year(ship_date) > 2024) AS shipped_past_calendar
    FROM (SELECT *, cast(ship_date - order_date AS int) AS lead_time FROM {DATED_FACTS})
    GROUP BY ALL
"""

PRODUCTS_ORDERED_TOGETHER = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM stored_facts)
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) > 1
"""

PRODUCT_MONTHLY_YOY = f"""
    WITH monthly AS (
        SELECT product_id, start_of_month, category, {AMOUNT_AGGS}, {ORDER_COUNT}
        FROM {DATED_FACTS} JOIN stored_products USING (product_id) GROUP BY ALL
    )
    SELECT *, {growth("sales")}, {growth("profit")}
    FROM (
        SELECT this.*, earlier.sales AS sales_ly, earlier.profit AS profit_ly,
               earlier.orders AS orders_ly
        FROM monthly AS this LEFT JOIN monthly AS earlier
            ON earlier.product_id = this.product_id
            AND earlier.start_of_month + INTERVAL 1 YEAR = this.start_of_month
    )
"""

STATE_MONTHLY_MA = f"""
    WITH located AS (FROM {DATED_FACTS} JOIN stored_geography USING (geography_id)),
    padded AS (
        SELECT country, region, state, start_of_month, sales, profit FROM located
        UNION ALL SELECT *, unnest((SELECT list(start_of_month) FROM {CALENDAR_MONTHS})), 0, 0
        FROM (SELECT DISTINCT country, region, state FROM located)
    )
    SELECT *, {MOVING_AVERAGES}
    FROM (SELECT country, region, state, start_of_month, {AMOUNT_AGGS} FROM padded GROUP BY ALL)
    WINDOW series AS (PARTITION BY country, region, state ORDER BY start_of_month)
"""

PERIOD_KPIS = ", ".join(
    f"""coalesce(sum(sales) FILTER ({predicate}), 0) AS sales_{period},
        coalesce(sum(profit) FILTER ({predicate}), 0) AS profit_{period},
        count(DISTINCT order_id) FILTER ({predicate}) AS orders_{period},
        count(DISTINCT customer_id) FILTER ({predicate}) AS customers_{period}"""
    for period, predicate in {
        "12m": "true",
        "ytd": "fact.year = year(ending.start_of_month)",
    }.items()
)
TRAILING_YEAR_KPIS = f"""
    SELECT ending.start_of_month, {PERIOD_KPIS}
    FROM {CALENDAR_MONTHS} AS ending LEFT JOIN {DATED_FACTS} AS fact
        ON fact.start_of_month <= ending.start_of_month
        AND fact.start_of_month > ending.start_of_month - INTERVAL 1 YEAR
    GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
        FROM (
            SELECT customer_id, min(start_of_month) AS cohort_month FROM {DATED_FACTS} GROUP BY ALL
        )
    )
    SELECT cohort_month,
           cast(date_diff('month', cohort_month, start_of_month) AS int) AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_customers,
           active_customers / cohort_customers AS retention, sum(sales) AS sales
    FROM {DATED_FACTS} JOIN cohorts USING (customer_id)
    GROUP BY cohort_month, start_of_month, cohort_customers
"""
