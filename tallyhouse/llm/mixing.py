"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. These values are accumulated
per source from a random offset, and a document is emitted once for each integer the running total
crosses, so its count is its expected value rounded up or down. Documents are sorted by size, so a
source deviates from its target by at most its largest document. With independent sampling, the
error would grow with the square root of the document count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.frames import (
    broadcast_if_small,
    identity,
    pack_row,
    unpack_row_with_results,
    workspace,
)
from tallyhouse.operators.ranking import nulls_last, rank_rows
from tallyhouse.sources.scratch import keep

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies are fixed-point multiples of 1 / UNIT, so prefix sums are exact in any order.
UNIT = 10**12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts. A budget of ``volume`` times the corpus size is allocated to sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. ``weights`` is either a mapping by source name, where
    unlisted sources get weight 0, or a sequence cycled over the sources in code point order.

    A null source is treated as its own source and sorts last. Null text has size 0, and a source
    with no words has target 0 and no copies. Ids may be null. Rows with the same id, source and
    text are all counted and get the same number of copies. Other columns are ignored, and empty
    input gives empty output. The result is deterministic for the same rows and ``seed``,
    regardless of row order or partitioning.
    """
    plan = _build_mix_plan(docs, weights, volume, max_copies, seed)
    row_plan = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return row_plan.select(
        "identity.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, keeping all columns and adding a 0-based ``copy``."""
    plan = _build_mix_plan(docs, weights, volume, max_copies, seed).filter("copies > 0")
    rows = docs.select(identity(["source", "text"]), pack_row())
    rows = rows.join(plan.select("identity", "copies"), "identity")
    replicated = rows.withColumn("copy", expr("explode(sequence(0, int(copies) - 1))"))
    return unpack_row_with_results(replicated, copy=col("copy"))


def _build_mix_plan(
    docs: DataFrame, weights: Weights, volume: float, max_copies: int, seed: int
) -> DataFrame:
    word_count = (
        coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long").alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(col("source").cast("string").alias("source")).alias("key")
    doc_sizes = docs.select(identity(["source", "text"]), join_key, word_count)
    with workspace(docs.sparkSession) as scratch:
        distinct_docs = scratch.keep(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats"))
        )
        sources = distinct_docs.groupBy("key").agg(
            expr("sum(size * repeats) AS source_size")
        )
        sources = scratch.keep(_with_weights(scratch.keep(sources), weights))
        words_per_weight = _solve_words_per_weight(sources, volume, max_copies)

        uncapped_target = when(
            col("weight") > 0, col("weight") * words_per_weight
        ).otherwise(0.0)
        target = least(uncapped_target, col("source_size") * float(max_copies))
        expected_copies = coalesce(try_divide(target, "source_size"), lit(0.0)) * UNIT
        docs_with_rates = distinct_docs.join(
            broadcast_if_small(sources), "key"
        ).withColumns(
            {"target": target, "expected": expected_copies.cast("decimal(18,0)")}
        )
        sort_keys = ["size * repeats", f"xxhash64({seed}L, identity)", "identity"]
        running_totals = rank_rows(
            docs_with_rates, sort_keys, within=["key"], amount="expected"
        )

        interval_end = f"running_amount + pmod(xxhash64({seed}L, key), {UNIT})"
        copies_sql = f"({interval_end}) div {UNIT} - ({interval_end} - expected) div {UNIT} AS copies"
        passthrough_cols = (
            "identity",
            "key.source",
            "size",
            "repeats",
            "source_size",
            "target",
        )
        return keep(running_totals.selectExpr(*passthrough_cols, copies_sql))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_rows, "key struct<source: string>, w double"
        )
        return sources.join(weight_lookup, "key", "left").selectExpr(
            *sources.columns, "nvl(w, 0) weight"
        )
    ranked = rank_rows(sources, nulls_last("key.source"))
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, volume: float, max_copies: int
) -> float:
    """Find words per unit weight by water-filling until uncapped sources absorb the leftover budget."""
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,12)"))),
            count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (volume * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped
