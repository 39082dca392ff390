"""Bulk-synchronous best-fit bin packing of token pieces into fixed-capacity sequences.

Each pass sorts the pending pieces and the gaps (free space in open sequences) by descending size,
with gaps before pieces of the same size. Best fit then reduces to bracket matching: a gap opens a
bracket and a piece closes one, which pairs each piece with the smallest gap that fits it and that
no earlier piece has taken. Brackets are matched by nesting depth, and depth is a prefix sum, so all
range partitions can be processed in parallel. Remaining free space carries over to the next pass.

Only counts are collected to the driver: one per size, and one per range partition.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    get_shuffle_partitions,
    pack_row,
    unpack_row_with_results,
    workspace,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import Scratch


def pack_best_fit(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. A new sequence is opened
    only when a lower bound proves that the open ones can't hold the pending pieces. Duplicate rows
    are packed separately, and all other columns pass through. A row whose length is null or outside
    1 to ``capacity`` gets nulls. Empty input returns an empty result.
    """
    result_scratch = Scratch(pieces.sparkSession)
    row_id = monotonically_increasing_id().alias("serial")
    indexed = result_scratch.keep(
        pieces.select(row_id, col("length").alias("size"), pack_row())
    )
    pending = indexed.filter(col("size").between(1, capacity)).select("serial", "size")
    with workspace(pieces.sparkSession) as scratch:
        placements = result_scratch.keep(_place_pieces(pending, capacity, scratch))
    placed = indexed.join(placements, "serial", "left")
    return unpack_row_with_results(
        placed, sequence_id=col("sequence_id"), offset=col("offset")
    )


def build_sequences(placed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into rows of ``sequence_id``, ``ids`` and ``segments``.

    Expects the output of ``tokenize_into_pieces`` after packing. The segments (offset, length,
    doc_id) give a trainer the boundaries for attention masking.
    """
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    grouped = (
        placed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


@dataclass
class _Census:
    """Histograms of pending pieces and gaps, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, unmatched: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        by_size = unmatched.groupBy("size").agg(count("serial"), count("sequence_id"))
        for size, num_pieces, num_gaps in by_size.collect():
            counts[:, size] = num_pieces, num_gaps
        return cls(*counts)

    @property
    def largest(self) -> int:
        return int(np.flatnonzero(self.pieces)[-1])

    def sequences_lacking(self) -> int:
        """Return a lower bound on the number of additional sequences needed.

        The bound holds because pieces of at least a given size fit only gaps of at least that size.
        """
        capacity = len(self.pieces) - 1
        sizes = np.arange(len(self.pieces))
        cum_pieces, cum_gaps, excess_tokens = (
            np.cumsum(counts[::-1])[::-1]
            for counts in (self.pieces, self.gaps, (self.pieces - self.gaps) * sizes)
        )
        count_bounds = [
            -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size))
            for size in np.flatnonzero(self.pieces)
        ]
        return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))

    def slots_per_gap(self) -> np.ndarray:
        """Return how many slots to split a gap of each size into, so it can take several pieces.

        Every slot of a split gap fits the largest piece. Splitting stops once there are enough
        slots for the pending pieces.
        """
        max_slots = np.arange(len(self.gaps)) // self.largest
        limit = 1
        while (
            limit < max_slots[-1]
            and np.minimum(max_slots, limit) @ self.gaps < self.pieces.sum()
        ):
            limit *= 2
        return max_slots.clip(1, limit)

    def line_counts(self) -> np.ndarray:
        """Return interleaved slot and piece counts, in descending order of size."""
        extra_slots = self.slots_per_gap() - 1
        slot_counts = np.zeros_like(self.gaps)
        np.add.at(
            slot_counts,
            np.arange(len(slot_counts)) - extra_slots * self.largest,
            self.gaps,
        )
        slot_counts[self.largest] += extra_slots @ self.gaps
        return np.column_stack([slot_counts, self.pieces])[::-1].ravel()


def _place_pieces(pending: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Run matching passes until every piece is placed.

    Each row in a pass is a pending piece (``serial``), a gap (``sequence_id``) or a placement
    (both).
    """
    unmatched = pending.withColumn("sequence_id", lit(None).cast("long"))
    placements, num_opened = [unmatched.limit(0)], 0
    while (histogram := _Census.of(unmatched, capacity)).pieces.any():
        num_needed = histogram.sequences_lacking()
        new_sequences = scratch.spark.range(num_opened, num_opened + num_needed).toDF(
            "sequence_id"
        )
        unmatched = union_by_name(
            unmatched, new_sequences.withColumn("size", lit(capacity))
        )
        histogram.gaps[capacity] += num_needed
        num_opened += num_needed

        result = scratch.keep(
            _match_pieces_to_slots(
                _range_partition_slots_and_pieces(unmatched, histogram, capacity)
            )
        )
        placements.append(result.dropna())
        unmatched = result.filter("serial IS NULL OR sequence_id IS NULL")

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "serial")
    offset = F.sum("size").over(sequence_window) - col("size")
    return union_by_name(*placements).select(
        "serial", "sequence_id", offset.alias("offset")
    )


def _range_partition_slots_and_pieces(
    unmatched: DataFrame, histogram: _Census, capacity: int
) -> DataFrame:
    """Split gaps into slots, and assign slots and pieces to balanced range partitions.

    A ``run`` is all slots, or all pieces, of one size. The histogram gives each run's start offset,
    so range boundaries need no sampling. A hashed ``rank`` spreads a large run over several
    partitions.
    """
    is_piece = col("serial").isNotNull()
    num_slots = when(is_piece, 1).otherwise(
        _array_literal(histogram.slots_per_gap())[col("size").cast("int")]
    )
    remainder = col("size") - (col("slots") - 1) * histogram.largest
    exploded = (
        unmatched.withColumn("slots", num_slots)
        .withColumn("slot", explode(sequence(lit(1), "slots")))
        .withColumn(
            "size", when(col("slot") == 1, remainder).otherwise(histogram.largest)
        )
    )
    run = (2 * (capacity - col("size")) + is_piece.cast("int")).cast("int")
    rank = xxhash64("serial", "sequence_id", "slot", "size")
    ranked = exploded.select(
        "serial", "sequence_id", "size", run.alias("run"), rank.alias("rank")
    )

    run_starts = np.r_[0, histogram.line_counts().cumsum()]
    start = _array_literal(run_starts)[col("run")]
    end = _array_literal(run_starts)[col("run") + 1]
    position = start + (end - start) * (col("rank") / 2.0**64 + 0.5)
    ranges_per_row = (
        get_shuffle_partitions(unmatched.sparkSession) * 4 / int(run_starts[-1])
    )
    return ranked.withColumn("range", (position * ranges_per_row).cast("int"))


def _match_pieces_to_slots(partitioned: DataFrame) -> DataFrame:
    """Match each piece to the preceding slot at its nesting level and sum each gap's free space."""
    is_piece = col("serial").isNotNull()
    depth_delta = when(is_piece, -1).otherwise(1)
    range_deltas = dict(partitioned.groupBy("range").agg(F.sum(depth_delta)).collect())
    start_depths = np.cumsum(
        [0, *(range_deltas.get(i, 0) for i in range(max(range_deltas)))]
    )

    range_window = Window.partitionBy("range").orderBy("run", "rank")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = _array_literal(start_depths)[col("range")] + F.sum(depth_delta).over(
        running_window
    )
    with_level = partitioned.withColumn("level", depth + is_piece.cast("int"))

    # A run has at most one row per level, so no window partition exceeds 2 * capacity rows.
    level_window = Window.partitionBy("level").orderBy("run")
    used_size = when(is_piece, 0).otherwise(lead("size", default=0).over(level_window))
    matched = with_level.select(
        "serial",
        coalesce("sequence_id", lag("sequence_id").over(level_window)).alias(
            "sequence_id"
        ),
        (col("size") - used_size).alias("size"),
    )
    return (
        matched.filter("size > 0")
        .groupBy("serial", "sequence_id")
        .agg(expr("sum(size) size"))
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build a constant array column from a single literal rather than one literal per element."""
    return from_json(lit(json.dumps(values.tolist())), "array<long>")
