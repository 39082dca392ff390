"""The semantic layer: KPIs by month, customer, product and geography.

Each operator takes and returns DataFrames; its ``.sql`` builds the query for the published view.
"""

from collections.abc import Sequence
from decimal import Decimal

from tallyhouse.functions.dates import MONTH, date_attributes_sql
from tallyhouse.functions.measures import (
    DISTINCT_COUNT_COLUMNS,
    growth_rate,
    measures_sql,
    ratio,
    trailing_mean,
)
from tallyhouse.functions.sql_text import SqlOperator
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.schema import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    TOTAL_TYPE,
    Calendar,
    Table,
)

# Every grain starts with these measures.
BASE_MEASURES = ["sales", "profit", "quantity", "avg_discount", "orders"]
SALES_PER_ORDER = f"{ratio('sales', 'orders')} AS avg_sales_per_order"

TOP_FRACTION = Decimal("0.2")


@SqlOperator
def summarise(facts: str, key: str, names: Sequence[str]) -> str:
    """Aggregate the named measures by ``key``, which must not be null.

    Sums and distinct counts read different columns and are aggregated separately. In a single
    aggregation, Spark would carry the decimal sums with every distinct value. Splitting them also
    lets it prune the counts from queries that don't select them.
    """
    sums_sql, counts_sql = (
        f"SELECT {key}, {measures_sql(*measure_group)} FROM {facts} GROUP BY {key}"
        for measure_group in (
            [n for n in names if n not in DISTINCT_COUNT_COLUMNS],
            [n for n in names if n in DISTINCT_COUNT_COLUMNS],
        )
    )
    return f"SELECT {key}, {', '.join(names)} FROM ({sums_sql}) LEFT JOIN ({counts_sql}) USING ({key})"


@SqlOperator
def sales_monthly(facts: str, calendar: Calendar | str = CALENDAR) -> str:
    """Compute KPIs for each month with facts, within the range of a calendar or date dimension.

    The calendar has no gaps, so a range filter at the scan replaces a join to the date dimension.
    """
    if isinstance(calendar, Calendar):
        first_day = f"DATE '{calendar.first_day}'"
        last_day = f"DATE '{calendar.last_day}'"
    else:
        first_day, last_day = (
            f"(SELECT {agg}(date_key) FROM {calendar})" for agg in ("min", "max")
        )
    facts_with_month = f"""(
        SELECT *, {date_attributes_sql("order_date", MONTH)} FROM {facts}
        WHERE order_date BETWEEN {first_day} AND {last_day}
    )"""
    labels = date_attributes_sql(
        MONTH, "year", "month_number", "month_name", "year_month"
    )
    totals = summarise.sql(
        facts_with_month,
        MONTH,
        [*BASE_MEASURES, "customers", "products", "profit_margin"],
    )
    return f"SELECT {MONTH}, {labels}, * EXCEPT ({MONTH}) FROM ({totals})"


@SqlOperator
def sales_monthly_yoy(monthly: str, periods: int = 12) -> str:
    """Add the KPIs from ``periods`` rows earlier and the year-over-year changes.

    The lag is row-based, so a month without facts shifts the comparison by one month.
    """
    growth_measures = ["sales", "profit", "orders", "customers"]
    yoy_measures = [*growth_measures, "profit_margin"]
    lag_sql = f"lag(struct({', '.join(yoy_measures)}), {periods}) OVER (ORDER BY start_of_month)"
    columns = [
        *(f"earlier.{name} AS {name}_ly" for name in yoy_measures),
        *(
            f"{growth_rate(name, f'earlier.{name}')} AS {name}_yoy_pct"
            for name in growth_measures
        ),
        "profit_margin - earlier.profit_margin AS profit_margin_delta",
    ]
    return f"""
        SELECT * EXCEPT (earlier), {", ".join(columns)}
        FROM (SELECT *, {lag_sql} AS earlier FROM {monthly})
    """


@SqlOperator
def sales_monthly_ma(
    monthly: str, windows: Sequence[int] = (3, 6), within: Sequence[str] = ()
) -> str:
    """Add trailing moving averages of sales and profit, partitioned by the ``within`` columns.

    Windows are row-based, so a missing month is skipped rather than treated as zero.
    """
    partition_by = f"PARTITION BY {', '.join(within)}" if within else ""
    moving_averages = ", ".join(
        f"{trailing_mean(amount, size, f'{partition_by} ORDER BY start_of_month')} AS {amount}_ma{size}"
        for amount in ("sales", "profit")
        for size in windows
    )
    return f"SELECT *, {moving_averages} FROM {monthly}"


@SqlOperator
def seasonality(monthly: str) -> str:
    """Average sales by month of year, over the years in which that month has facts."""
    return f"""
        SELECT month_number, month_name, {ratio("sum(sales)", "count(*)")} AS avg_monthly_sales
        FROM {monthly}
        GROUP BY ALL
    """


@SqlOperator
def latest_yoy(yoy: str, months: int = 20) -> str:
    """Return year-over-year sales, orders and margin for the latest months."""
    suffixes = {"sales": "yoy_pct", "orders": "yoy_pct", "profit_margin": "delta"}
    columns = ", ".join(
        f"{name}, {name}_ly, {name}_{suffix}" for name, suffix in suffixes.items()
    )
    return f"SELECT start_of_month, {columns} FROM {yoy} ORDER BY 1 DESC LIMIT {months}"


@SqlOperator
def earliest_ma(averages: str, months: int = 12) -> str:
    """Return sales, profit and their moving averages for the earliest (warm-up) months."""
    columns = ", ".join(
        f"{name}, {name}_ma3, {name}_ma6" for name in ("sales", "profit")
    )
    return f"SELECT start_of_month, {columns} FROM {averages} ORDER BY 1 LIMIT {months}"


@SqlOperator
def customer_sales(facts: str, customers: str) -> str:
    """Compute KPIs for each member of the customer dimension that has facts."""
    return _aggregate_by_member(
        facts, customers, DIM_CUSTOMER, "products", SALES_PER_ORDER
    )


@SqlOperator
def product_sales(facts: str, products: str) -> str:
    """Compute KPIs for each member of the product dimension that has facts."""
    return _aggregate_by_member(
        facts, products, DIM_PRODUCT, "customers", SALES_PER_ORDER
    )


@SqlOperator
def geography_sales(facts: str, geography: str) -> str:
    """Compute KPIs for each member of the geography dimension that has facts."""
    return _aggregate_by_member(facts, geography, DIM_GEOGRAPHY, "customers")


@SqlOperator
def pareto(totals: str, member: str, within: Sequence[str] = ()) -> str:
    """Rank members by descending sales, adding their sales share and cumulative share.

    ``member`` sets the column names: for ``customer``, ties are broken by ascending ``customer_id``
    and the result has ``customer_rank``, ``total_customers`` and ``customer_pct_rank``.
    """
    ranked = rank_rows.sql(totals, ["-sales", f"{member}_id"], within, amount="sales")
    return f"""
        SELECT * EXCEPT (position, running_amount, group_rows, group_amount),
               position AS {member}_rank,
               group_rows AS total_{member}s,
               cast(group_amount AS {TOTAL_TYPE}) AS total_sales,
               {ratio("sales", "group_amount")} AS sales_share,
               {ratio("running_amount", "group_amount")} AS cum_sales_share,
               {ratio("position", "group_rows")} AS {member}_pct_rank
        FROM ({ranked})
    """


@SqlOperator
def customer_sales_ranked(by_customer: str) -> str:
    """Compute the Pareto curve of all customers."""
    return pareto.sql(by_customer, "customer")


@SqlOperator
def top_customers_share(ranked: str, fraction: Decimal = TOP_FRACTION) -> str:
    """Return one row with the sales share of the top ``fraction`` of ranked customers."""
    return f"SELECT {top_share_sql(fraction)} AS top20pct_customers_sales_share FROM {ranked}"


def top_share_sql(fraction: Decimal) -> str:
    """Build the SQL aggregate for the highest cumulative share in the top fraction of customers.

    The cutoff uses decimal arithmetic, so it is exact. The share is null if no customer qualifies.
    """
    return f"max(cum_sales_share) FILTER (WHERE customer_rank <= total_customers * {fraction}BD)"


def _aggregate_by_member(
    facts: str, members: str, dimension: Table, count_measure: str, *derived: str
) -> str:
    """Aggregate facts by the dimension key before joining, so the join sees one row per member."""
    totals = summarise.sql(
        facts, dimension.key, [*BASE_MEASURES, count_measure, "profit_margin"]
    )
    columns = ", ".join(
        [*dimension.columns, *BASE_MEASURES, count_measure, *derived, "profit_margin"]
    )
    return f"SELECT {columns} FROM ({totals}) JOIN {members} USING ({dimension.key})"
