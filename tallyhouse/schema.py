"""The data model: source order lines, the star schema and the reporting calendar."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, sequence

MONEY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Order line columns in source file order, mapped to their target types.
LINE_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": MONEY_TYPE,
    "quantity": "int",
    "discount": "decimal(6,4)",
    "profit": MONEY_TYPE,
}
RAW_TYPES = dict.fromkeys(LINE_TYPES, "string")
CAST_COLUMNS = [name for name, data_type in LINE_TYPES.items() if data_type != "string"]

CUSTOMER_ATTRIBUTES = ["customer_name", "segment"]
PRODUCT_CATEGORY_COLUMNS = ["category", "sub_category"]
PRODUCT_ATTRIBUTES = [*PRODUCT_CATEGORY_COLUMNS, "product_name"]
GEOGRAPHY_COLUMNS = ["country", "region", "state", "city", "postal_code"]

# Order line columns carried into the fact table. All except ship_mode must be non-null.
LINE_BASE_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
]
LINE_MEASURES = ["sales", "quantity", "discount", "profit"]
REQUIRED_COLUMNS = [
    name for name in LINE_BASE_COLUMNS + LINE_MEASURES if name != "ship_mode"
]

# The three layers of a warehouse, each a database in Spark's catalog.
STAGING = "stg"
CURATED = "dw"
SEMANTIC = "sem"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string such as ``"row_id bigint, order_id string"``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def get_line_types(*names: str) -> dict[str, str]:
    """Return the data types of the given order line columns."""
    return {name: LINE_TYPES[name] for name in names}


@dataclass(frozen=True)
class Calendar:
    """The reporting date range and the rules for mapping source dates onto it.

    Source dates are three slash-separated numbers, with month, day and year ordered as in
    ``date_order``. They are shifted forward by ``shift_years``.
    """

    first_day: date = date(2021, 1, 1)
    last_day: date = date(2024, 12, 31)
    shift_years: int = 7
    date_order: str = "MDY"

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before {self.first_day}"
            )
        if sorted(self.date_order) != ["D", "M", "Y"]:
            raise ValueError(
                f"date_order must arrange D, M and Y, not {self.date_order!r}"
            )

    def covers(self, column: str = "order_date") -> Column:
        """Return a filter for dates within the calendar. Supports predicate pushdown."""
        return col(column).between(self.first_day, self.last_day)

    def joined_with(self, other: "Calendar") -> "Calendar":
        """Return a calendar spanning both date ranges. Date order and year shift must match."""
        if (self.shift_years, self.date_order) != (other.shift_years, other.date_order):
            raise ValueError(
                f"Dates are read as {self.date_order} and shifted by {self.shift_years} years "
                f"here, not as {other.date_order} and by {other.shift_years}"
            )
        bounds = self.first_day, self.last_day, other.first_day, other.last_day
        return Calendar(min(bounds), max(bounds), self.shift_years, self.date_order)

    def months(self) -> Column:
        """Return an array column with the first day of each month in the calendar."""
        first_month, last_month = (
            lit(day.replace(day=1)) for day in (self.first_day, self.last_day)
        )
        return sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))


CALENDAR = Calendar()


@dataclass(frozen=True)
class Partition:
    """A table's integer partition column.

    If ``expression`` is set, the column is derived on write and hidden from readers. ``day`` names
    the source date column of a table partitioned by month.
    """

    column: str
    expression: str | None = None
    day: str | None = None

    @classmethod
    def by_month(cls, column: str, date_column: str) -> "Partition":
        return cls(
            column, f"year({date_column}) * 100 + month({date_column})", date_column
        )

    def between(self, start_date: date, end_date: date) -> Column:
        """Return an inclusive date range filter that enables partition pruning by month."""
        month_bounds = (
            bound.year * 100 + bound.month for bound in (start_date, end_date)
        )
        return col(self.column).between(*month_bounds) & col(self.day).between(
            start_date, end_date
        )


# Streams write each micro-batch to its own partition, so a replay overwrites it idempotently.
BATCH_PARTITION = Partition("batch_id")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: layer, name, schema, key and partitioning.

    A table with ``fold`` is stored as per-batch deltas and merged on read into one row per key.
    ``fold`` maps columns to their SQL aggregates; unlisted columns take their latest value.
    """

    layer: str
    name: str
    types: Mapping[str, str]
    key: str | None = None
    partition: Partition | None = None
    fold: Mapping[str, str] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)


DIM_CUSTOMER = Table(
    CURATED,
    "dim_customer",
    get_line_types("customer_id", *CUSTOMER_ATTRIBUTES),
    key="customer_id",
)
DIM_PRODUCT = Table(
    CURATED,
    "dim_product",
    get_line_types("product_id", *PRODUCT_ATTRIBUTES),
    key="product_id",
)
DIM_GEOGRAPHY = Table(
    CURATED,
    "dim_geography",
    {"geography_id": "bigint", **get_line_types(*GEOGRAPHY_COLUMNS)},
    key="geography_id",
)
DIM_DATE = Table(
    CURATED,
    "dim_date",
    {
        "date_key": "date",
        "year": "int",
        "month_number": "int",
        "month_name": "string",
        "quarter": "int",
        "year_month": "int",
        "start_of_month": "date",
    },
    key="date_key",
)
# One row for the warehouse's initial calendar, and one for each extension.
CALENDARS = Table(
    CURATED,
    "calendars",
    {
        "first_day": "date",
        "last_day": "date",
        "shift_years": "int",
        "date_order": "string",
    },
)
FACT_SALES = Table(
    CURATED,
    "fact_sales",
    {
        **get_line_types(*LINE_BASE_COLUMNS),
        "geography_id": "bigint",
        **get_line_types(*LINE_MEASURES),
    },
    key="row_id",
    partition=Partition.by_month("order_month", "order_date"),
)


class Star(NamedTuple):
    """Fact and dimension DataFrames for a whole warehouse, or for the rows added by one load."""

    customers: DataFrame
    products: DataFrame
    geography: DataFrame
    facts: DataFrame

    def dimensions(self) -> list[tuple[Table, DataFrame]]:
        """Return a (table, DataFrame) pair for each dimension."""
        return [
            (DIM_CUSTOMER, self.customers),
            (DIM_PRODUCT, self.products),
            (DIM_GEOGRAPHY, self.geography),
        ]


STAR_TABLES = [DIM_CUSTOMER, DIM_PRODUCT, DIM_GEOGRAPHY, FACT_SALES]
