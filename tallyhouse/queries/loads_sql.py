"""DuckDB SQL for the expected outputs of the batch jobs."""

from tallyhouse.queries.audits_sql import (
    DUPLICATE_ROW_IDS,
    TOTAL_AMOUNTS,
    count_sql,
    combine_summaries_sql,
)
from tallyhouse.queries.deltas_sql import new_geographies_sql
from tallyhouse.queries.kpis_sql import (
    AMOUNT_AGGS,
    CUSTOMER_COUNT,
    MARGIN,
    ORDER_COUNT,
    growth,
)
from tallyhouse.queries.staging_sql import (
    FULL_LOAD_VALIDATION_CTES,
    LINE_MEASURES,
    LINE_BASE_COLUMNS,
    GEOGRAPHY_COLUMNS,
    TYPED_CTES,
    conflicting_customers,
    ranked_product_records_sql,
    typed_lines_ctes,
)
from tallyhouse.schema import LINE_TYPES

MONTH = "cast(date_trunc('month', order_date) AS date) AS start_of_month"
FLAT_LINE_COLUMNS = f"""
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    product_id, category, sub_category, product_name, geography_id, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}
"""

# Parse each file as a single string with regexes to build the ``verdicts`` and ``landed`` CTEs.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
LANDED_FIELDS = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(LINE_TYPES, 1)
)
LANDED_CTES = rf"""
    texts AS (
        SELECT file_name, regexp_replace(
            string_agg(line_text || chr(10), '' ORDER BY line_no), '^\x{{FEFF}}', ''
        ) AS content
        FROM export_lines GROUP BY ALL
    ),
    records AS (
        SELECT file_name, list_transform(
            regexp_extract_all(regexp_replace(record, '\r?\n$', ','), '({CSV_FIELD_PATTERN}),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
        ) AS fields
        FROM (
            SELECT file_name,
                   unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])*\n')[2:]) AS record
            FROM texts
        )
    ),
    verdicts AS (
        SELECT file_name, regexp_full_match(content, '(?:{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*\r?\n)*')
               AND file_name NOT IN (SELECT file_name FROM records WHERE len(fields) != 21)
               AS accepted
        FROM texts
    ),
    landed AS (
        SELECT file_name, {LANDED_FIELDS}
        FROM records JOIN verdicts USING (file_name) WHERE accepted
    )
"""

STAGE_CSV_EXPORT = f"WITH {LANDED_CTES} FROM landed"

CSV_TO_MONTHLY_KPIS = f"""
    WITH {LANDED_CTES}, {typed_lines_ctes("landed")}, {FULL_LOAD_VALIDATION_CTES}
    SELECT *, lag(sales, 12) OVER series AS sales_ly, {growth("sales")},
           avg(sales) OVER (series ROWS 2 PRECEDING) AS sales_ma3
    FROM (
        SELECT {MONTH}, {AMOUNT_AGGS}, {ORDER_COUNT}, {CUSTOMER_COUNT}, {MARGIN}
        FROM remaining WHERE complete GROUP BY ALL
    )
    WINDOW series AS (ORDER BY start_of_month)
"""

FULL_LOAD = f"""
    WITH {TYPED_CTES}, {FULL_LOAD_VALIDATION_CTES}, places AS (
        SELECT *, row_number() OVER (ORDER BY {GEOGRAPHY_COLUMNS}) AS geography_id
        FROM (SELECT DISTINCT {GEOGRAPHY_COLUMNS} FROM remaining WHERE country IS NOT NULL)
    )
    SELECT {FLAT_LINE_COLUMNS}
    FROM (SELECT * EXCLUDE (category, sub_category, product_name) FROM remaining)
    JOIN ({ranked_product_records_sql("remaining")}) USING (product_id)
    JOIN places USING ({GEOGRAPHY_COLUMNS})
    WHERE record_rank = 1
"""


def _strict_load_ctes(batch: str, target: str, appends: bool) -> str:
    """Build CTEs for an all-or-nothing load of ``batch`` into the ``<target>_<table>`` tables:
    ``<batch>_<table>`` for the resulting star schema, ``<batch>_outcome`` for status and totals.
    """
    candidates = (
        f"typed ANTI JOIN {target}_facts USING (row_id)" if appends else "typed"
    )
    new_customer_lines = f"{batch} ANTI JOIN {target}_customers USING (customer_id)"
    customer_lines = new_customer_lines if appends else batch
    line_ctes = f"WITH {typed_lines_ctes(batch)}, candidates AS (FROM {candidates} WHERE complete)"
    violations_sql = combine_summaries_sql(
        count_sql("parsed WHERE unreadable", "unreadable_lines"),
        count_sql(
            f"({conflicting_customers(customer_lines)})", "conflicting_customers"
        ),
        count_sql("candidates WHERE missing", "missing_value_lines"),
        count_sql("candidates WHERE outside", "outside_calendar_lines"),
        count_sql(
            "(SELECT row_id FROM candidates GROUP BY ALL HAVING count(row_id) > 1)",
            "repeated_row_ids",
        ),
    )
    sources = {
        "customers": ("customer_id", f"{batch} WHERE customer_id IS NOT NULL"),
        "products": ("product_id", f"{batch} WHERE product_id IS NOT NULL"),
        "geography": (GEOGRAPHY_COLUMNS, f"{batch} WHERE country IS NOT NULL"),
        "facts": ("row_id, sales", f"({line_ctes} FROM candidates)"),
    }
    is_loaded = f"(SELECT loaded FROM {batch}_verdict)"
    table_ctes = []
    for table, (columns, source) in sources.items():
        existing = (
            f"SELECT {columns} FROM {target}_{table} WHERE {appends} OR NOT {is_loaded}"
        )
        incoming = f"FROM (SELECT {columns} FROM {source}) WHERE {is_loaded}"
        table_ctes.append(
            f"{batch}_{table} AS ({existing} UNION ALL ({incoming} EXCEPT {existing}))"
        )
    outcome_sql = combine_summaries_sql(
        f"SELECT '{batch}' AS delivery, * FROM {batch}_verdict",
        count_sql(f"{batch}_customers", "customer_count"),
        count_sql(f"{batch}_products", "product_count"),
        count_sql(f"{batch}_geography", "geography_count"),
        f"SELECT count(*) AS fact_rows, sum(sales) AS total_sales FROM {batch}_facts",
    )
    return f"""
        {batch}_verdict AS (
            {line_ctes} SELECT greatest(*COLUMNS(*)) = 0 AS loaded, * FROM ({violations_sql})
        ),
        {", ".join(table_ctes)},
        {batch}_outcome AS ({outcome_sql})
    """


def _strict_loads_sql(appends: bool) -> str:
    return f"""
        WITH {_strict_load_ctes("sales_raw", "stored", appends)},
             {_strict_load_ctes("sales_clean", "sales_raw", appends)}
        FROM sales_raw_outcome UNION ALL FROM sales_clean_outcome
    """


FULL_LOAD_ALL_OR_NOTHING = _strict_loads_sql(appends=False)
INCREMENTAL_LOAD_ALL_OR_NOTHING = _strict_loads_sql(appends=True)

# CTEs for validated rows (``remaining``), inserted facts (``added``) and the post-refresh tables.
REFRESH_CTES = f"""
    remaining AS (
        FROM parsed WHERE valid
        QUALIFY (count(*) OVER (PARTITION BY row_id) = 1
                 OR row_id IN (SELECT row_id FROM stored_facts))
            AND (customer_id NOT IN ({conflicting_customers("(FROM parsed WHERE valid)")})
                 OR customer_id IN (SELECT customer_id FROM stored_customers))
    ),
    added AS (
        SELECT {LINE_BASE_COLUMNS}, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}
        FROM remaining ANTI JOIN stored_facts USING (row_id) WHERE complete
    ),
    facts AS (
        SELECT *, true AS is_added FROM added
        UNION ALL SELECT {LINE_BASE_COLUMNS}, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}, false
        FROM stored_facts LEFT JOIN stored_geography USING (geography_id)
    ),
    customers AS (
        FROM stored_customers
        UNION SELECT customer_id, customer_name, segment
        FROM remaining ANTI JOIN stored_customers USING (customer_id)
    ),
    products AS (
        FROM stored_products
        UNION SELECT product_id, category, sub_category, product_name
        FROM ({ranked_product_records_sql("remaining")}) ANTI JOIN stored_products USING (product_id)
        WHERE record_rank = 1
    )
"""
TYPED_REFRESH_CTES = f"{TYPED_CTES}, {REFRESH_CTES}"

INCREMENTAL_LOAD = f"WITH {TYPED_REFRESH_CTES} " + combine_summaries_sql(
    count_sql("customers", "customer_count"),
    count_sql("products", "product_count"),
    count_sql(
        f"(FROM stored_geography UNION ALL {new_geographies_sql('remaining')})",
        "geography_count",
    ),
    f"SELECT count(*) AS fact_rows, {TOTAL_AMOUNTS} FROM facts",
    "SELECT count(*) - (SELECT count(*) FROM remaining) AS quarantined_lines FROM sales_raw",
    count_sql(f"({DUPLICATE_ROW_IDS})", "duplicate_row_id_count"),
    count_sql("typed ANTI JOIN facts USING (row_id)", "new_rows_not_loaded_count"),
)

INCREMENTAL_LOAD_RESTART = f"""
    WITH {TYPED_REFRESH_CTES}
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, product_id,
           product_name, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}
    FROM facts LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
"""

GRAIN_FACTS = {
    "fact": "facts",
    "monthly": "facts WHERE year(order_date) BETWEEN 2021 AND 2024",
    "customer": "facts SEMI JOIN customers USING (customer_id)",
    "product": "facts SEMI JOIN products USING (product_id)",
    "geography": """facts ANTI JOIN (FROM stored_facts ANTI JOIN stored_geography
        USING (geography_id)) USING (row_id)""",
}
CSV_REFRESH_FLOW = (
    f"WITH {LANDED_CTES}, {typed_lines_ctes('landed')}, {REFRESH_CTES} "
    + combine_summaries_sql(
        count_sql("verdicts WHERE NOT accepted", "refused_files"),
        count_sql("landed", "landed_rows"),
        "SELECT count(*) - (SELECT count(*) FROM remaining) AS quarantined_lines FROM landed",
        count_sql(
            "(SELECT 1 FROM typed GROUP BY row_id HAVING count(*) > 1)",
            "duplicate_row_id_count",
        ),
        count_sql("typed ANTI JOIN facts USING (row_id)", "new_rows_not_loaded_count"),
        count_sql("facts", "fact_rows"),
        *(
            f"SELECT sum(sales) AS {grain}_sales, sum(profit) AS {grain}_profit FROM {facts}"
            for grain, facts in GRAIN_FACTS.items()
        ),
    )
)

EXTEND_CALENDAR = f"""
    WITH {typed_lines_ctes("sales_raw", last_year=2025)}, {REFRESH_CTES}
    SELECT *, lag(sales, 12) OVER (ORDER BY start_of_month) AS sales_ly
    FROM (
        SELECT {MONTH}, {AMOUNT_AGGS}, {ORDER_COUNT}, {CUSTOMER_COUNT}
        FROM facts WHERE year(order_date) BETWEEN 2021 AND 2025 GROUP BY ALL
    )
"""


def _orphan_keys_sql(key: str, dimension: str, attributes_sql: str) -> str:
    return f"""
        SELECT '{key}' AS column_name, cast(orphans.{key} AS varchar) AS member_id,
               described.{key} IS NULL AS is_placeholder, described.*, fact_rows, sales
        FROM (
            SELECT {key}, count(*) AS fact_rows, sum(sales) AS sales
            FROM stored_facts ANTI JOIN {dimension} USING ({key}) GROUP BY ALL
        ) AS orphans
        LEFT JOIN ({attributes_sql}) AS described ON described.{key} = orphans.{key}
    """


CONSISTENT_CUSTOMERS = """
    FROM (SELECT DISTINCT customer_id, customer_name, segment FROM sales_raw)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
"""
CANONICAL_PRODUCTS = (
    f"FROM ({ranked_product_records_sql('sales_raw')}) WHERE record_rank = 1"
)
REPAIR_ORPHAN_FACTS = f"""
    SELECT column_name, member_id, is_placeholder, customer_name, segment, category, sub_category,
           product_name, fact_rows, sales
    FROM (
        {_orphan_keys_sql("customer_id", "stored_customers", CONSISTENT_CUSTOMERS)}
        UNION ALL BY NAME {_orphan_keys_sql("product_id", "stored_products", CANONICAL_PRODUCTS)}
        UNION ALL BY NAME {_orphan_keys_sql("geography_id", "stored_geography", "FROM stored_geography")}
    )
"""

BEFORE_LOAD_FILTER = "FILTER (NOT is_added)"
REFRESH_MONTHLY_RESTATEMENT = f"""
    WITH {TYPED_REFRESH_CTES}
    SELECT {MONTH}, count(*) FILTER (is_added) AS added_lines,
           sum(sales) {BEFORE_LOAD_FILTER} AS sales_before, sum(sales) AS sales_after,
           sum(profit) {BEFORE_LOAD_FILTER} AS profit_before, sum(profit) AS profit_after,
           nullif(count(DISTINCT order_id) {BEFORE_LOAD_FILTER}, 0) AS orders_before,
           count(DISTINCT order_id) AS orders_after,
           nullif(count(DISTINCT customer_id) {BEFORE_LOAD_FILTER}, 0) AS customers_before,
           count(DISTINCT customer_id) AS customers_after
    FROM facts WHERE year(order_date) BETWEEN 2021 AND 2024 GROUP BY ALL
"""

UPSERT_FACT_CORRECTIONS = f"""
    WITH {typed_lines_ctes("sales_snapshots")}, winners AS (
        FROM (
            FROM parsed WHERE valid AND complete
            QUALIFY count(*) OVER (PARTITION BY snapshot_no, row_id) = 1
        )
        QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY row_id)
    )
    SELECT {LINE_BASE_COLUMNS}, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}, snapshot_no,
           row_id NOT IN (SELECT row_id FROM stored_facts) AS inserted
    FROM winners
    UNION ALL SELECT {LINE_BASE_COLUMNS}, {GEOGRAPHY_COLUMNS}, {LINE_MEASURES}, NULL, false
    FROM stored_facts ANTI JOIN winners USING (row_id)
    LEFT JOIN stored_geography USING (geography_id)
"""

CUSTOMER_HISTORY = """
    WITH observations AS (
        SELECT *, NULL AS snapshot_no FROM stored_customers
        UNION ALL FROM (
            SELECT DISTINCT customer_id, customer_name, segment, snapshot_no
            FROM sales_snapshots WHERE customer_id IS NOT NULL
        )
        QUALIFY count(*) OVER (PARTITION BY customer_id, snapshot_no) = 1
    ),
    versions AS (
        FROM observations
        QUALIFY [customer_name, segment] IS DISTINCT FROM lag([customer_name, segment])
                OVER (PARTITION BY customer_id ORDER BY snapshot_no NULLS FIRST)
    )
    SELECT customer_id, cast(row_number() OVER in_order AS int) AS version_no, customer_name,
           segment, snapshot_no AS from_snapshot, lead(snapshot_no) OVER in_order AS to_snapshot,
           to_snapshot IS NULL AS is_current
    FROM versions WINDOW in_order AS (PARTITION BY customer_id ORDER BY snapshot_no NULLS FIRST)
"""

EXPORT_FLAT_SALES = f"""
    SELECT {FLAT_LINE_COLUMNS}, cast(year(day) AS int) AS year, cast(quarter(day) AS int) AS quarter,
           cast(strftime(day, '%Y%m') AS int) AS year_month
    FROM (
        SELECT *, if(year(order_date) BETWEEN 2021 AND 2024, order_date, NULL) AS day
        FROM stored_facts
    )
    LEFT JOIN stored_customers USING (customer_id)
    LEFT JOIN stored_products USING (product_id)
    LEFT JOIN stored_geography USING (geography_id)
"""
