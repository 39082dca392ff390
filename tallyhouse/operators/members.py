"""Exact distinct counts of orders, customers and products at several grains in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallyhouse.functions.measures import DISTINCT_COUNT_COLUMNS, measures
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.schema import TOTAL_TYPE

AMOUNTS = ["sales", "profit"]
HEADLINE_KINDS = ["orders", "customers"]


def explode_members(kinds: Sequence[str]) -> Column:
    """Explode a fact into one (``kind``, ``member``) row per distinct-count measure in ``kinds``."""
    members = (
        struct(lit(k).alias("kind"), col(DISTINCT_COUNT_COLUMNS[k]).alias("member"))
        for k in kinds
    )
    return inline(array(*members))


def member_rows(
    facts: DataFrame, keys: Sequence[str], fact_count: int | None = None
) -> DataFrame:
    """Return one row per distinct order or customer within each ``keys`` group.

    Sales and profit are set only on the order rows, so summing all rows doesn't double count. The
    shuffle key includes the member, so a large group can't cause skew. Duplicates are rare, so rows
    are aggregated only after the shuffle. Partitions are sized from ``fact_count``, which defaults
    to counting the facts.
    """
    is_order = col("kind") == "orders"
    fact_count = facts.count() if fact_count is None else fact_count
    members = facts.select(*keys, *AMOUNTS, explode_members(HEADLINE_KINDS))
    members = members.withColumns({name: when(is_order, col(name)) for name in AMOUNTS})
    return (
        repartition_by_row_count(
            members, len(HEADLINE_KINDS) * fact_count, *keys, "kind", "member"
        )
        .groupBy(*keys, "kind", "member")
        .agg(*measures(*AMOUNTS))
    )


def grouping_set_kpis(
    facts: DataFrame,
    keys: Sequence[str],
    grouping_sets: Mapping[int, Sequence[str]],
    label_column: str,
    fact_count: int | None = None,
) -> DataFrame:
    """Compute sales, profit, orders, customers and margin for grouping sets over a few ``keys``.

    ``grouping_sets`` maps each ``label_column`` value to its grouping keys; the other keys are
    null. ``CUBE`` with two distinct counts would shuffle every fact three times per grouping set.

    However, most keys are constant within a member: an order has one year, segment and location.
    Rolling up such a key can't double count the member, so the counts are additive. Members are
    deduplicated only once per rollup of their varying keys, and only the small table of counts is
    expanded across all grouping sets. Sets of keys are encoded as bitmasks.

    ``fact_count`` is an approximate row count for sizing partitions. If omitted, facts are counted.
    """
    key_bits = {key: 1 << position for position, key in enumerate(keys)}
    rollup_masks = {
        label: sum(bit for key, bit in key_bits.items() if key not in group_keys)
        for label, group_keys in grouping_sets.items()
    }

    def nullify_keys(mask: str) -> list[Column]:
        """Return the key columns, each set to null where its bit is set in the ``mask`` column."""
        return [
            expr(f"if({mask} & {key_bits[key]} = 0, {key}, NULL) AS {key}")
            for key in keys
        ]

    # A member has at most one row per finest-grain group, so its window is no larger than the result.
    window = "OVER (PARTITION BY kind, member)"
    varying_mask_sql = " + ".join(
        f"if(any({key} IS NULL) {window} OR min({key}) {window} < max({key}) {window}, {bit}, 0)"
        for key, bit in key_bits.items()
    )
    # For each possible mask of varying keys, list the submasks that the grouping sets roll up.
    submasks = [
        sorted({mask & varying for mask in rollup_masks.values()})
        for varying in range(1 << len(keys))
    ]
    fact_count = facts.count() if fact_count is None else fact_count
    members = member_rows(facts, keys, fact_count)
    counts = (
        repartition_by_row_count(
            members, len(HEADLINE_KINDS) * fact_count, "kind", "member"
        )
        .withColumn("varying", expr(varying_mask_sql))
        .withColumn("merged", explode(lit(submasks)[col("varying")]))
        .groupBy("kind", "member", "varying", "merged", *nullify_keys("merged"))
        .agg(*measures(*AMOUNTS))
        .groupBy("kind", "varying", "merged", *keys)
        .agg(count("*").alias("members"), *measures(*AMOUNTS))
    )

    masks_by_label = map_from_arrays(
        lit(list(rollup_masks)), lit(list(rollup_masks.values()))
    )
    return (
        counts.select("*", explode(masks_by_label).alias(label_column, "mask"))
        .filter("mask & varying = merged")
        .groupBy(label_column, *nullify_keys("mask"))
        .agg(
            *(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in AMOUNTS),
            *(
                expr(f"sum(if(kind = '{kind}', members, 0)) AS {kind}")
                for kind in HEADLINE_KINDS
            ),
            *measures("profit_margin"),
        )
    )
