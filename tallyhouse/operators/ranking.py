"""Exact ranks and running totals computed without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.functions.sql_text import SqlOperator
from tallyhouse.sources.scratch import Scratch

BUCKETS_PER_TASK = 16
MAX_BUCKETS = 2**16


@SqlOperator
def rank_rows(
    rows: str, order: Sequence[str], within: Sequence[str] = (), amount: str = "0"
) -> str:
    """Rank the rows of each ``within`` group by the ``order`` expressions, ascending.

    Adds ``position`` (1-based), ``running_amount`` (the inclusive cumulative sum of ``amount``),
    ``group_rows`` and ``group_amount``. The sort key must be unique within each group.

    Rows are range-partitioned into buckets at boundaries sampled by hash. Each bucket is ranked
    independently, then offset by the counts and sums of the preceding buckets. Boundaries are full
    sort keys, so large groups and long runs of ties are split like any other range; they affect
    load balance but never the result. Nothing is random or depends on the input partitioning, so
    task retries are deterministic.
    """
    num_buckets = _bucket_count()
    group_key = _struct_sql(within or ["0"])
    steps = [num_buckets >> level for level in range(1, num_buckets.bit_length())]
    binary_search = ", ".join(
        f"low_{n} + if(get(cuts, low_{n} + {step - 1}) <= sort_key, {step}, 0) AS low_{n + 1}"
        for n, step in enumerate(steps)
    )
    return f"""
        WITH keyed AS (
            SELECT struct(*) AS source, {group_key} AS group_key,
                   {_struct_sql([*within, *order])} AS sort_key, {amount} AS amount
            FROM {rows}
        ),
        picks AS (
            SELECT min(struct(xxhash64(sort_key), sort_key)).sort_key AS cut
            FROM keyed
            GROUP BY pmod(hash(sort_key), {num_buckets - 1})
        ),
        with_cuts AS (
            SELECT *, (SELECT sort_array(collect_list(cut)) FROM picks) AS cuts FROM keyed
        ),
        sliced AS (
            SELECT source, group_key, sort_key, amount, low_{len(steps)} AS slice
            FROM (SELECT *, 0 AS low_0, {binary_search} FROM with_cuts)
        ),
        offsets AS (
            SELECT group_key, slice,
                   sum(count(*)) OVER so_far - count(*) AS rows_before,
                   sum(sum(amount)) OVER so_far AS amount_through,
                   sum(count(*)) OVER whole AS group_rows,
                   sum(sum(amount)) OVER whole AS group_amount,
                   sum(amount) AS slice_amount
            FROM sliced
            GROUP BY group_key, slice
            WINDOW whole AS (PARTITION BY group_key),
                   so_far AS (PARTITION BY group_key ORDER BY slice)
        )
        SELECT source.*,
               rows_before + row_number() OVER in_slice AS position,
               amount_through - slice_amount + sum(amount) OVER in_slice AS running_amount,
               group_rows,
               group_amount
        FROM sliced JOIN offsets USING (group_key, slice)
        WINDOW in_slice AS (
            PARTITION BY group_key, slice ORDER BY sort_key ROWS UNBOUNDED PRECEDING
        )
    """


def nulls_last(*columns: str) -> list[str]:
    """Build sort expressions that order by each of ``columns`` in turn, with nulls last."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


def assign_surrogate_keys(
    members: DataFrame, key: str, start_after: int = 0, scratch: Scratch | None = None
) -> DataFrame:
    """Assign sequential keys from ``start_after + 1`` to distinct members, ordered by all columns.

    The members are globally sorted and materialised with per-partition sequence numbers, which
    keeps the keys stable. Each partition's numbers are then offset to continue from the previous
    partition.
    """
    sorted_df = members.orderBy(*map(asc_nulls_last, members.columns))
    id_columns = {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered_df = (scratch or Scratch(members.sparkSession)).keep(
        sorted_df.withColumns(id_columns)
    )
    partitions = sorted(
        numbered_df.groupBy("task").agg(F.min("serial"), count("*")).collect()
    )

    offsets = [0] * (partitions[-1].task + 1 if partitions else 1)
    next_key = start_after + 1
    for partition_id, first_serial, row_count in partitions:
        offsets[partition_id] = next_key - first_serial
        next_key += row_count
    offset_sql = f"array({', '.join(map(str, offsets))})[task]"
    return numbered_df.selectExpr(f"serial + {offset_sql} AS {key}", *members.columns)


def _struct_sql(expressions: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS part_{n}" for n, expr in enumerate(expressions))
        + ")"
    )


def _bucket_count() -> int:
    """Return a power of two that gives each shuffle partition several buckets, to balance load."""
    num_partitions = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_BUCKETS, 1 << (BUCKETS_PER_TASK * num_partitions - 1).bit_length())
