"""DuckDB SQL for the rows a refresh would insert and the updates it would ignore."""

from tallyhouse.queries.staging_sql import (
    BUILD_DIM_CUSTOMER,
    BUILD_DIM_PRODUCT,
    LINE_MEASURES,
    LINE_BASE_COLUMNS,
    GEOGRAPHY_COLUMNS,
    STORED_GEOGRAPHY_IDS,
    TYPED_CTES,
)


def new_geographies_sql(source_table: str) -> str:
    """Build SQL for new geographies, with surrogate keys continuing from the stored maximum."""
    return f"""
        SELECT row_number() OVER (ORDER BY {GEOGRAPHY_COLUMNS})
               + (SELECT greatest(max(geography_id), 0) FROM stored_geography) AS geography_id, *
        FROM (
            SELECT {GEOGRAPHY_COLUMNS} FROM {source_table} WHERE country IS NOT NULL
            EXCEPT SELECT {GEOGRAPHY_COLUMNS} FROM stored_geography
        )
    """


NEW_CUSTOMERS = (
    f"FROM ({BUILD_DIM_CUSTOMER}) ANTI JOIN stored_customers USING (customer_id)"
)
NEW_PRODUCTS = (
    f"FROM ({BUILD_DIM_PRODUCT}) ANTI JOIN stored_products USING (product_id)"
)
NEW_GEOGRAPHIES = new_geographies_sql("sales_raw")

NEW_FACTS = f"""
    WITH {TYPED_CTES}, places AS (
        SELECT *, false AS new_place FROM ({STORED_GEOGRAPHY_IDS})
        UNION ALL BY NAME SELECT *, true AS new_place FROM ({NEW_GEOGRAPHIES})
    )
    SELECT {LINE_BASE_COLUMNS}, geography_id, {LINE_MEASURES}, {GEOGRAPHY_COLUMNS}, new_place
    FROM typed ANTI JOIN stored_facts USING (row_id) JOIN places USING ({GEOGRAPHY_COLUMNS})
"""

DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN line.{column} IS DISTINCT FROM fact.{column} THEN '{column}' END"
    for column in f"{LINE_BASE_COLUMNS}, {LINE_MEASURES}".split(", ")
)
IGNORED_FACT_CHANGES = f"""
    WITH {TYPED_CTES}
    SELECT row_id, concat_ws(',', {DIFFERING_COLUMNS}) AS changed_columns,
           cast(line.sales AS decimal(28,4)) - fact.sales AS sales_delta,
           cast(line.profit AS decimal(28,4)) - fact.profit AS profit_delta
    FROM typed AS line JOIN stored_facts AS fact USING (row_id)
    WHERE changed_columns != ''
"""

IGNORED_DIMENSION_CHANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {dim}_id AS member_id, line.{column} AS staged_value,
               known.{column} AS stored_value, count(*) AS line_count
        FROM sales_raw AS line JOIN stored_{dim}s AS known USING ({dim}_id)
        WHERE staged_value IS DISTINCT FROM stored_value GROUP BY ALL"""
    for dim, columns in {
        "customer": ["customer_name", "segment"],
        "product": ["category", "sub_category", "product_name"],
    }.items()
    for column in columns
)
