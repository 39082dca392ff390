"""Running KPIs per month and per customer that stay exact with late-arriving facts.

Sums are additive across micro-batches. For distinct counts, the stream keeps each key's members in
state, and a batch counts only those seen for the first time. There is no watermark, so late data is
never dropped and state is never evicted.

Each batch writes only its deltas, without reading earlier totals. The deltas are merged on read
into one row per key; ``Warehouse.compact`` keeps those reads fast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import MONTH
from tallyhouse.functions.measures import DISTINCT_COUNT_COLUMNS, ratio
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.members import explode_members
from tallyhouse.operators.series import with_month
from tallyhouse.schema import BATCH_PARTITION, DIM_CUSTOMER, SEMANTIC, TOTAL_TYPE, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start

# Maps each additive column to the per-fact SQL expression that it sums.
ADDITIVE_MEASURES = {
    "line_count": "1",
    "sales": "sales",
    "profit": "profit",
    "quantity": "quantity",
    "discount_sum": "discount",
}
RUNNING_TOTAL_TYPES = {
    "line_count": "bigint",
    "sales": TOTAL_TYPE,
    "profit": TOTAL_TYPE,
    "quantity": "bigint",
    "discount_sum": TOTAL_TYPE,
    "avg_discount": "double",
    "profit_margin": "double",
    "first_order_date": "date",
    "last_order_date": "date",
}
RATIOS = {
    "avg_discount": ("discount_sum", "line_count"),
    "profit_margin": ("profit", "sales"),
}
MERGE_AGGS = {
    **{name: f"sum({name})" for name in [*ADDITIVE_MEASURES, *DISTINCT_COUNT_COLUMNS]},
    **{
        name: ratio(f"sum({numer})", f"sum({denom})")
        for name, (numer, denom) in RATIOS.items()
    },
    "first_order_date": "min(first_order_date)",
    "last_order_date": "max(last_order_date)",
}
MONTHLY_TOTALS = Table(
    SEMANTIC,
    "running_monthly_sales",
    {
        MONTH: "date",
        **RUNNING_TOTAL_TYPES,
        **dict.fromkeys(DISTINCT_COUNT_COLUMNS, "bigint"),
    },
    key=MONTH,
    partition=BATCH_PARTITION,
    fold=MERGE_AGGS,
)
CUSTOMER_TOTALS = Table(
    SEMANTIC,
    "running_customer_sales",
    {
        **DIM_CUSTOMER.types,
        "is_stored": "boolean",
        **RUNNING_TOTAL_TYPES,
        "orders": "bigint",
    },
    key="customer_id",
    partition=BATCH_PARTITION,
    fold=MERGE_AGGS,
)


def track_monthly_sales(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly KPI table from a stream of facts."""
    return _start_running_totals(
        warehouse, with_month(facts, warehouse.calendar), MONTHLY_TOTALS, every
    )


def track_customer_sales(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update per-customer totals from a stream of facts.

    Customers missing from the dimension are retained with ``is_stored`` set to false, so their
    totals are complete if they are added later.
    """

    def enrich(totals_df: DataFrame) -> DataFrame:
        customers_df = warehouse.read(DIM_CUSTOMER).withColumn("is_stored", lit(True))
        return totals_df.join(customers_df, "customer_id", "left").fillna(
            False, ["is_stored"]
        )

    return _start_running_totals(warehouse, facts, CUSTOMER_TOTALS, every, enrich)


def _start_running_totals(
    warehouse: Warehouse,
    facts: DataFrame,
    table: Table,
    every: str | None,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    distinct_measures = [name for name in DISTINCT_COUNT_COLUMNS if name in table.types]

    def write_deltas(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.groupBy(table.key).agg(
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
            *(count_if(col("kind") == name).alias(name) for name in distinct_measures),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        ratios = {name: F.expr(ratio(*operands)) for name, operands in RATIOS.items()}
        warehouse.file_batch(table, enrich(deltas_df.withColumns(ratios)), batch_id)

    measure_exprs = [f"{expr} AS {name}" for name, expr in ADDITIVE_MEASURES.items()]
    measures_df = facts.selectExpr(table.key, "order_date", *measure_exprs)
    new_members_df = _emit_first_seen_members(facts, table.key, distinct_measures)
    return start(
        union_by_name(measures_df, new_members_df),
        warehouse,
        table.name,
        write_deltas,
        every,
    )


def _emit_first_seen_members(
    facts: DataFrame, key: str, distinct_measures: Sequence[str]
) -> DataFrame:
    """Emit a (``key``, ``kind``) row per distinct member of a key in the batch it first appears in.

    ``dropDuplicates`` would send all rows for a hot key to one task, whereas an aggregate combines
    them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even on
    replay, so a member is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        facts.select(
            key, current_timestamp().alias("seen"), explode_members(distinct_measures)
        )
        .groupBy(key, "kind", "member")
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .select(key, "kind")
    )
