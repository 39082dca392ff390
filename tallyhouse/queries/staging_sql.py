"""DuckDB SQL for the staging queries, plus SQL fragments shared with other queries."""

GEOGRAPHY_COLUMNS = "country, region, state, city, postal_code"
LINE_BASE_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id"
)
LINE_MEASURES = "sales, quantity, discount, profit"


def _parse_integer_sql(column: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim({column}, ' ') AS {data_type}) END"""


def _parse_decimal_sql(column: str, data_type: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(trim({column}, ' ') AS decimal(38,4)) AS {data_type}) END"""


def _parse_date_sql(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
            AND right(trim({column}, ' '), 4) BETWEEN '0001' AND '9992'
        THEN cast(try_strptime(trim({column}, ' '), '%m/%d/%Y') + INTERVAL 7 YEAR AS date) END"""


CAST_EXPRESSIONS = {
    "row_id": _parse_integer_sql("row_id", "bigint"),
    "order_date": _parse_date_sql("order_date"),
    "ship_date": _parse_date_sql("ship_date"),
    "sales": _parse_decimal_sql("sales", "decimal(18,4)"),
    "quantity": _parse_integer_sql("quantity", "int"),
    "discount": _parse_decimal_sql("discount", "decimal(6,4)"),
    "profit": _parse_decimal_sql("profit", "decimal(18,4)"),
}


def typed_lines_ctes(source: str, last_year: int = 2024) -> str:
    """Build the ``parsed`` (all lines, with validation flags) and ``typed`` CTEs over raw lines."""
    casts = ", ".join(
        f"{expression} AS as_{name}" for name, expression in CAST_EXPRESSIONS.items()
    )
    cast_failed = " OR ".join(
        f"({name} IS NOT NULL AND as_{name} IS NULL)" for name in CAST_EXPRESSIONS
    )
    renames = ", ".join(
        f"{name} AS {name}_text, as_{name} AS {name}" for name in CAST_EXPRESSIONS
    )
    required_columns = f"{LINE_BASE_COLUMNS}, {LINE_MEASURES}".replace(
        "ship_mode, ", ""
    ).split(", ")
    return f"""
        converted AS (SELECT *, {cast_failed} AS unreadable FROM (SELECT *, {casts} FROM {source})),
        parsed AS (
            SELECT *,
                   {" OR ".join(f"{name} IS NULL" for name in required_columns)} AS missing,
                   coalesce(year(order_date) NOT BETWEEN 2021 AND {last_year}, false) AS outside,
                   NOT (unreadable OR missing OR outside) AS valid,
                   country || region || state || city || postal_code IS NOT NULL AS complete
            FROM (SELECT * RENAME ({renames}) FROM converted)
        ),
        typed AS (FROM parsed WHERE NOT unreadable)
    """


def conflicting_customers(source: str) -> str:
    """Build a query for the customer IDs that have multiple names or segments in ``source``."""
    return f"""
        SELECT customer_id FROM {source} WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT [customer_name, segment]) > 1
    """


def ranked_product_records_sql(source: str) -> str:
    """Build a query for the distinct product records in ``source``, with line count and rank."""
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY product_id ORDER BY line_count DESC, product_name, category, sub_category
        ) AS record_rank
        FROM (
            SELECT product_id, category, sub_category, product_name, count(*) AS line_count
            FROM {source} WHERE product_id IS NOT NULL GROUP BY ALL
        )
    """


TYPED_CTES = typed_lines_ctes("sales_raw")
STORED_GEOGRAPHY_IDS = f"""
    SELECT {GEOGRAPHY_COLUMNS}, min(geography_id) AS geography_id FROM stored_geography GROUP BY ALL
"""

# Defines ``screened`` (all lines, with any full-load rejection reason) and ``remaining`` (the lines
# that passed).
FULL_LOAD_VALIDATION_CTES = f"""
    screened AS (
        SELECT *, CASE
            WHEN unreadable THEN 'unreadable'
            WHEN missing THEN 'missing_value'
            WHEN outside THEN 'outside_calendar'
            WHEN count(*) OVER (PARTITION BY valid, row_id) > 1 THEN 'repeated_row_id'
            WHEN customer_id IN ({conflicting_customers("(FROM parsed WHERE valid)")})
                THEN 'customer_conflict'
        END AS reason
        FROM parsed
    ),
    remaining AS (FROM screened WHERE reason IS NULL)
"""

TYPE_SALES = f"""
    WITH {TYPED_CTES}
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
           country, city, state, postal_code, region, product_id, category, sub_category,
           product_name, {LINE_MEASURES}
    FROM typed
"""

CAST_VIOLATIONS = f"WITH {TYPED_CTES} " + " UNION ALL ".join(
    f"""SELECT row_id_text AS row_id, '{name}' AS column_name, {name}_text AS raw_value
        FROM parsed WHERE parsed.{name} IS NULL AND {name}_text IS NOT NULL"""
    for name in CAST_EXPRESSIONS
)

PROFILE_RAW = """
    SELECT count(*) AS raw_rows, min(order_date) AS min_order_date_raw,
           max(order_date) AS max_order_date_raw
    FROM sales_raw
"""

PROFILE_DATES = f"""
    WITH {TYPED_CTES}
    SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
           min(ship_date) AS min_ship_date, max(ship_date) AS max_ship_date
    FROM typed
"""

PROFILE_SALES = f"""
    WITH {TYPED_CTES}
    SELECT min(sales) AS min_sales, max(sales) AS max_sales, sum(sales) AS total_sales FROM typed
"""

STAGING_PROFILE = f"""
    FROM ({PROFILE_RAW})
    POSITIONAL JOIN (SELECT count(*) AS typed_rows FROM ({TYPE_SALES}))
    POSITIONAL JOIN ({PROFILE_DATES})
    POSITIONAL JOIN ({PROFILE_SALES})
"""

BUILD_DIM_CUSTOMER = """
    SELECT customer_id, customer_name, segment FROM sales_raw
    WHERE customer_id IS NOT NULL GROUP BY ALL
"""

BUILD_DIM_PRODUCT = f"""
    SELECT * EXCLUDE (line_count, record_rank) FROM ({ranked_product_records_sql("sales_raw")})
    WHERE record_rank = 1
"""

BUILD_DIM_GEOGRAPHY = f"""
    SELECT row_number() OVER (ORDER BY {GEOGRAPHY_COLUMNS}) AS geography_id, *
    FROM (SELECT DISTINCT {GEOGRAPHY_COLUMNS} FROM sales_raw WHERE country IS NOT NULL)
"""

BUILD_FACT_SALES = f"""
    WITH {TYPED_CTES}
    SELECT {LINE_BASE_COLUMNS}, geography_id, {LINE_MEASURES}
    FROM typed JOIN ({STORED_GEOGRAPHY_IDS}) USING ({GEOGRAPHY_COLUMNS})
"""

PRODUCT_NAME_CONFLICTS = f"""
    SELECT product_id, cast(record_rank AS int) AS record_rank, category, sub_category,
           product_name, line_count,
           line_count / sum(line_count) OVER (PARTITION BY product_id) AS line_share
    FROM ({ranked_product_records_sql("sales_raw")})
    QUALIFY count(*) OVER (PARTITION BY product_id) > 1
"""

LOAD_REJECTS = f"""
    WITH {TYPED_CTES}, {FULL_LOAD_VALIDATION_CTES}
    SELECT row_id_text AS row_id, order_id, order_date_text AS order_date, customer_id, product_id,
           sales_text AS sales, coalesce(reason, 'incomplete_place') AS reason
    FROM screened WHERE screened.reason IS NOT NULL OR NOT complete
"""
