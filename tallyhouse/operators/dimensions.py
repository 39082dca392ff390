"""Transform order lines into the star schema, for full or incremental loads.

When lines span multiple batches, ``arrival`` names the column that orders the batches. Each
dimension member then takes its attributes from the first batch it appears in, and keeps that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, greatest, lit

from tallyhouse.functions.dates import DATE_ATTRIBUTES, date_attribute
from tallyhouse.functions.measures import ratio
from tallyhouse.operators.joins import skew_aware_join, union_by_name
from tallyhouse.operators.ranking import assign_surrogate_keys, nulls_last, rank_rows
from tallyhouse.schema import (
    CALENDAR,
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    GEOGRAPHY_COLUMNS,
    PRODUCT_ATTRIBUTES,
    Calendar,
    Star,
)
from tallyhouse.sources.scratch import Scratch

# Sort order for choosing a product's canonical record: highest line count, then lowest values.
RECORD_ORDER = ["-line_count", *nulls_last("product_name", "category", "sub_category")]

MEMBER_ATTRIBUTES = {
    "customer_id": CUSTOMER_ATTRIBUTES,
    "product_id": PRODUCT_ATTRIBUTES,
    "geography_id": GEOGRAPHY_COLUMNS,
}
FLAT_COLUMNS = [
    column
    for name in FACT_SALES.columns
    for column in (name, *MEMBER_ATTRIBUTES.get(name, ()))
]


def place_is_complete() -> Column:
    """Check that all five geography columns are non-null, as required to load a line as a fact."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in GEOGRAPHY_COLUMNS))


def dim_customer(lines: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    """Return distinct customers. Without ``arrival``, conflicting attributes give multiple rows."""
    customers = (
        lines.dropna(subset="customer_id")
        .select(*DIM_CUSTOMER.columns, *arrival)
        .distinct()
    )
    return (
        _first_row_per_key(customers, "customer_id", [*arrival, *CUSTOMER_ATTRIBUTES])
        if arrival
        else customers
    )


def dim_product(lines: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    """Return the canonical record for each product."""
    records = _product_records(lines, arrival)
    return _first_row_per_key(records, "product_id", [*arrival, *RECORD_ORDER]).drop(
        "line_count"
    )


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Rank the records of each product that has more than one; rank 1 is the canonical record."""
    ranked = rank_rows(
        _product_records(lines), RECORD_ORDER, ["product_id"], amount="line_count"
    )
    return ranked.filter(col("group_rows") > 1).selectExpr(
        "product_id",
        "cast(position AS int) AS record_rank",
        *PRODUCT_ATTRIBUTES,
        "line_count",
        f"{ratio('line_count', 'group_amount')} AS line_share",
    )


def dim_geography(lines: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return distinct locations that have a country, with surrogate keys from 1 in sort order."""
    return assign_surrogate_keys(
        _distinct_places(lines), "geography_id", scratch=scratch
    )


def dim_date(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    days = spark.range(
        0, (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    date_key = date_add(lit(calendar.first_day), col("id").cast("int")).alias(
        "date_key"
    )
    attributes = [date_attribute(name, "date_key") for name in DATE_ATTRIBUTES]
    return days.select(date_key).select("date_key", *attributes)


def deduplicate_place_ids(geography: DataFrame) -> DataFrame:
    """Deduplicate the geography dimension, keeping the smallest id for each location."""
    return geography.groupBy(GEOGRAPHY_COLUMNS).agg(
        F.min("geography_id").alias("geography_id")
    )


def fact_sales(typed_lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Convert typed lines to fact rows, dropping those with an incomplete or unmatched location."""
    return skew_aware_join(
        typed_lines, deduplicate_place_ids(geography), GEOGRAPHY_COLUMNS, "inner"
    ).select(FACT_SALES.columns)


def new_customers(
    lines: DataFrame, customers: DataFrame, arrival: Sequence[str] = ()
) -> DataFrame:
    """Return the customers in ``lines`` whose id is not yet in the customer dimension."""
    return dim_customer(lines, arrival).join(customers, "customer_id", "anti")


def new_products(
    lines: DataFrame, products: DataFrame, arrival: Sequence[str] = ()
) -> DataFrame:
    """Return the canonical record for each product in ``lines`` not yet in the dimension."""
    return dim_product(lines, arrival).join(products, "product_id", "anti")


def max_geography_id(*tables: DataFrame) -> int:
    """Return the highest ``geography_id`` across the given tables, defaulting to 0."""
    ids = union_by_name(*(table.select("geography_id") for table in tables))
    return ids.agg(greatest(F.max("geography_id"), lit(0))).first()[0]


def find_new_places(
    lines: DataFrame, geography: DataFrame, arrival: Sequence[str] = ()
) -> DataFrame:
    """Return the locations in ``lines`` that are not yet in the geography dimension.

    The join is null-safe, so an incomplete location isn't reinserted on every refresh.
    """
    incoming = _distinct_places(lines, arrival).alias("delivered")
    stored = geography.alias("stored")
    join_condition = [
        col(f"delivered.{column}").eqNullSafe(col(f"stored.{column}"))
        for column in GEOGRAPHY_COLUMNS
    ]
    return incoming.join(stored, join_condition, "anti")


def new_geographies(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Return new locations, with surrogate keys starting above the current maximum."""
    locations = find_new_places(lines, geography)
    return assign_surrogate_keys(locations, "geography_id", max_geography_id(geography))


def new_facts(
    typed_lines: DataFrame, stored: Star, added_geography: DataFrame
) -> DataFrame:
    """Return the fact rows a refresh would append, with their location and a ``new_place`` flag.

    Constraints are not enforced yet, so duplicates and nulls are retained.
    """
    geography_lookup = union_by_name(
        deduplicate_place_ids(stored.geography).withColumn("new_place", lit(False)),
        added_geography.withColumn("new_place", lit(True)),
    )
    new_lines = typed_lines.join(stored.facts, "row_id", "anti").join(
        geography_lookup, GEOGRAPHY_COLUMNS
    )
    return new_lines.select(*FACT_SALES.columns, *GEOGRAPHY_COLUMNS, "new_place")


def flatten(star: Star) -> DataFrame:
    """Denormalise the facts by left-joining each dimension; unmatched attributes are null.

    These are plain table joins, so Spark broadcasts small dimensions and otherwise splits skewed
    partitions. Extra fact columns are preserved.
    """
    joined = star.facts
    for table, members in star.dimensions():
        joined = joined.join(members, table.key, "left")
    extra_columns = [
        column for column in star.facts.columns if column not in FACT_SALES.types
    ]
    return joined.select(*FLAT_COLUMNS, *extra_columns)


def _distinct_places(lines: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    locations = lines.dropna(subset="country").groupBy(GEOGRAPHY_COLUMNS)
    first_arrivals = [F.min(column).alias(column) for column in arrival]
    return locations.agg(count("*"), *first_arrivals).select(
        *arrival, *GEOGRAPHY_COLUMNS
    )


def _product_records(lines: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
    records = lines.dropna(subset="product_id").groupBy(*DIM_PRODUCT.columns, *arrival)
    return records.agg(count("*").alias("line_count"))


def _first_row_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark also applies the filter before the window's shuffle, so each task shuffles only one row
    per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(expr, order_by))
    )
    return (
        rows.withColumn("position", row_number).filter("position = 1").drop("position")
    )
