"""DuckDB SQL for the models and groupings that have a unique solution."""

DISCOUNT_MARGIN_FIT = """
    SELECT category, sub_category, count(*) AS line_count,
           if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL)
               AS intercept,
           if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
           if(slope < 0, -intercept / slope, NULL) AS break_even_discount
    FROM stored_facts JOIN stored_products USING (product_id)
    WHERE sales > 0 GROUP BY category, sub_category
"""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE pairs AS (
        SELECT product_id, nullif(product_name, '') AS name FROM stored_products
        UNION SELECT product_id, nullif(product_name, '') FROM sales_raw
        WHERE product_id IS NOT NULL
    ),
    reach AS (
        SELECT product_id, product_id AS other FROM pairs
        UNION SELECT reach.product_id, onward.product_id
        FROM reach
        JOIN pairs AS via ON via.product_id = reach.other
        JOIN pairs AS onward ON onward.name = via.name
    )
    FROM (SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
    JOIN (SELECT product_id, count(name) AS name_count FROM pairs GROUP BY ALL) USING (product_id)
"""
