"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tallyhouse.queries.kpis_sql import BASE_AGGS, MARGIN, SALES_MONTHLY
from tallyhouse.queries.loads_sql import LANDED_CTES
from tallyhouse.queries.staging_sql import typed_lines_ctes

STREAM_CSV_LANDING = f"""
    WITH {LANDED_CTES}
    SELECT file_name, accepted, count(landed.file_name) AS landed_rows,
           count(DISTINCT order_id) AS orders
    FROM verdicts LEFT JOIN landed USING (file_name) GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
    WITH {typed_lines_ctes("sales_snapshots")}
    SELECT snapshot_no, count(*) AS line_count,
           count(*) FILTER (unreadable) AS unreadable_lines,
           count(*) FILTER (missing AND NOT unreadable) AS missing_value_lines,
           count(*) FILTER (outside AND NOT missing AND NOT unreadable) AS outside_calendar_lines,
           count(*) FILTER (valid AND NOT complete) AS incomplete_place_lines,
           count(*) FILTER (valid AND complete AND known) AS stored_lines,
           count(*) FILTER (valid AND complete AND NOT known) AS new_lines,
           coalesce(sum(sales) FILTER (valid AND complete AND NOT known), 0) AS new_sales
    FROM (SELECT *, row_id IN (SELECT row_id FROM stored_facts) AS known FROM parsed)
    GROUP BY ALL
"""

STREAM_DUPLICATE_ROW_IDS = f"""
    WITH {typed_lines_ctes("sales_snapshots")}
    SELECT row_id, count(row_id) AS row_count, min(snapshot_no) AS first_snapshot_no,
           max(snapshot_no) AS last_snapshot_no, min(sales) AS min_sales, max(sales) AS max_sales
    FROM typed GROUP BY ALL HAVING row_count > 1
"""

STREAM_SALES_MONTHLY = f"""
    SELECT * EXCLUDE (year, month_number, month_name, year_month) FROM ({SALES_MONTHLY})
"""

STREAM_CUSTOMER_SALES = f"""
    SELECT stored_customers.*, count(*) AS line_count, {BASE_AGGS},
           min(order_date) AS first_order_date, max(order_date) AS last_order_date, {MARGIN}
    FROM stored_customers JOIN stored_facts USING (customer_id) GROUP BY ALL
"""
