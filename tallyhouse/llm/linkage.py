"""Near-duplicate clustering with blocking keys and exact verification, without materializing pairs.

Two documents are candidates if they share a blocking key. No candidate is missed, but no stage
emits all pairs of a group, and no task holds more than two tiles of documents:

1. Exact duplicates are reduced to one representative.
2. Overlapping key buckets are merged into *candidate groups* (the ``hood`` column), so a document
   is shuffled once or twice rather than once per key.
3. Groups are split into *tiles*. A task verifies the candidates in a tile that aren't connected
   yet, and emits one edge per document. A few pivots, replicated to every tile, connect the tiles.
4. This connects most of a large cluster in linear time. Only the documents left outside it are then
   compared against all other tiles of their group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
)

from tallyhouse.llm.frames import (
    broadcast_if_small,
    identity,
    join_with_prefilter,
    get_shuffle_partitions,
)
from tallyhouse.llm.tasks import map_rows
from tallyhouse.operators.components import resolve_component_roots
from tallyhouse.operators.joins import skew_aware_join, union_by_name
from tallyhouse.sources.scratch import Scratch

TILE_BYTES = 16 << 20
NUM_PIVOTS = 16


class DocumentComparator(Protocol):
    """Compares the documents within one task, addressed by index."""

    def screen(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the subset of ``other_indices`` that are candidate matches for ``index``."""

    def confirm(self, index: int, other_index: int) -> bool:
        """Return whether a candidate pair passes exact verification."""

    def late_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the matching pairs among those ``screen`` deferred whose labels still differ."""


class SimilarityMethod(Protocol):
    """Defines blocking and verification for near-duplicate detection."""

    def keys(self, sketches: DataFrame) -> DataFrame:
        """Generate rows of ``doc_id`` and blocking ``key`` from ``doc_id`` and ``sketch``."""

    def body(self) -> Column:
        """Return the binary payload, derived from ``text``, that exact verification needs."""

    def judge(self, sketches: tuple, bodies: tuple) -> DocumentComparator:
        """Create a comparator for the given documents."""


def find_duplicate_clusters(
    docs: DataFrame,
    sketches: DataFrame,
    method: SimilarityMethod,
    scratch: Scratch,
    tile_documents: int,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in its cluster, where the two differ.

    ``sketches`` is a materialized table with each document's ``identity``, its ``sketch`` and a
    ``digest`` shared by exact duplicates. Rows with a null id or digest are never matched.
    """
    sketches = sketches.filter("identity.doc_id IS NOT NULL AND digest IS NOT NULL")
    dedup_aggs = F.min("identity").alias("identity"), first("sketch").alias("sketch")
    representatives = scratch.keep(sketches.groupBy("digest").agg(*dedup_aggs))
    representatives = representatives.withColumn("doc_id", col("identity.doc_id"))
    exact_edges = sketches.selectExpr("digest", "identity.doc_id AS child").join(
        representatives, "digest"
    )
    exact_edges = exact_edges.filter("doc_id < child").selectExpr(
        "child", "doc_id AS parent"
    )

    # Each sketch explodes into many keys, so use more partitions than the input size suggests.
    repartitioned = representatives.select("doc_id", "sketch").repartition(
        get_shuffle_partitions(scratch.spark), "doc_id"
    )
    members = scratch.keep(_build_candidate_groups(method.keys(repartitioned), scratch))
    load = greatest(octet_length("body") / TILE_BYTES, lit(1 / tile_documents))
    members = scratch.keep(
        _with_bodies(members, representatives, docs, method).withColumn("load", load)
    )
    group_sizes = members.groupBy("hood").agg(
        expr("ceil(sum(load)) tiles"), expr("count(*) members")
    )
    large_groups = broadcast_if_small(scratch.keep(group_sizes.filter("tiles > 1")))

    edges = resolve_component_roots(
        union_by_name(
            exact_edges,
            _find_edges(_build_intra_tile_cells(members, large_groups), method),
        ),
        scratch,
    )
    if not large_groups.isEmpty():
        cross_tile_cells = _build_cross_tile_cells(
            members, large_groups, edges, scratch
        )
        edges = resolve_component_roots(
            union_by_name(edges, _find_edges(cross_tile_cells, method)), scratch
        )
    return edges.toDF("doc_id", "class_id")


def _build_candidate_groups(keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each ``doc_id`` to groups (``hood``) so that documents sharing a key share a group.

    Buckets with the same leader (minimum id) are merged. Each merged bucket is then assigned to the
    smallest leader of any of its members.
    """
    buckets = keys.groupBy("key").agg(
        expr("min(doc_id) leader"), expr("max(doc_id) last")
    )
    shared_buckets = buckets.filter("leader < last").drop("last")
    doc_leaders = scratch.keep(
        skew_aware_join(keys, shared_buckets, "key", "inner")
        .select("doc_id", "leader")
        .distinct()
    )
    # Window partitions are bounded: a document has at most as many leaders as keys.
    min_leaders = doc_leaders.withColumn(
        "lowest", F.min("leader").over(Window.partitionBy("doc_id"))
    )
    groups = min_leaders.groupBy("leader").agg(expr("min(lowest) hood"))
    return (
        skew_aware_join(doc_leaders, groups, "leader", "inner")
        .select("doc_id", "hood")
        .distinct()
    )


def _with_bodies(
    members: DataFrame,
    representatives: DataFrame,
    docs: DataFrame,
    method: SimilarityMethod,
) -> DataFrame:
    member_ids = members.select("doc_id")
    texts = join_with_prefilter(
        docs.select("doc_id", "text"), member_ids, "doc_id", "left_semi"
    )
    bodies = texts.select(identity(), method.body().alias("body")).dropDuplicates(
        ["identity"]
    )
    enriched = members.join(representatives, "doc_id").join(bodies, "identity")
    return enriched.select("hood", "doc_id", "sketch", "body")


def _build_intra_tile_cells(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one comparison cell per tile, replicating the group's pivots to each."""
    tiles_sql = f"""CASE WHEN tiles IS NULL THEN array(0L)
        WHEN pmod(hash(doc_id), members) < {NUM_PIVOTS} AND load <= 1 / {NUM_PIVOTS}
        THEN sequence(0L, tiles - 1) ELSE array(pmod(xxhash64(doc_id), tiles)) END"""
    tiled = members.join(large_groups, "hood", "left").withColumn(
        "tile", explode(expr(tiles_sql))
    )
    return tiled.withColumns({"other_tile": col("tile"), "root": col("doc_id")})


def _build_cross_tile_cells(
    members: DataFrame, large_groups: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build one comparison cell per tile pair, unless both are in the group's largest cluster."""
    member_roots = members.select("hood", "doc_id", "load").join(
        large_groups, "hood", "left_semi"
    )
    member_roots = member_roots.join(edges.toDF("doc_id", "root"), "doc_id", "left")
    member_roots = scratch.keep(
        member_roots.withColumn("root", coalesce("root", "doc_id"))
    )
    cluster_loads = member_roots.groupBy("hood", "root").agg(expr("sum(load) load"))
    groups = cluster_loads.groupBy("hood").agg(
        expr("max(struct(load, root)).root AS main"),
        expr("ceil(max(load)) AS main_tiles"),
        expr(
            "if(count(*) > 1, greatest(1, ceil(sum(load) - max(load))), 0) AS outer_tiles"
        ),
    )
    tile_assignments = skew_aware_join(
        member_roots, groups.filter("outer_tiles > 0"), "hood", "inner"
    ).selectExpr(
        "hood",
        "doc_id",
        "root",
        """if(root = main, outer_tiles + pmod(xxhash64(doc_id), main_tiles),
              pmod(xxhash64(doc_id), outer_tiles)) AS tile""",
        "outer_tiles + if(root = main, 0, main_tiles) AS tiles_to_meet",
    )
    tiled = members.join(
        broadcast_if_small(scratch.keep(tile_assignments)), ["hood", "doc_id"]
    )
    return tiled.withColumn(
        "other_tile", expr("explode(sequence(0L, tiles_to_meet - 1))")
    )


def _find_edges(tiled: DataFrame, method: SimilarityMethod) -> DataFrame:
    cell_key = "struct(hood, least(tile, other_tile) AS low, greatest(tile, other_tile) AS high) cell"
    cells = tiled.selectExpr(cell_key, "tile", "root", "sketch", "body")
    cells = cells.repartition(
        get_shuffle_partitions(tiled.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    return map_rows(
        cells, partial(_find_cell_edges, method=method), "child long, parent long"
    )


def _find_cell_edges(
    rows: Iterator[tuple], method: SimilarityMethod
) -> Iterator[tuple[int, int]]:
    for cell, members in groupby(rows, itemgetter(0)):
        _, tiles, roots, sketches, bodies = zip(*members)
        comparator, tiles, labels = (
            method.judge(sketches, bodies),
            np.array(tiles),
            np.array(roots),
        )
        for i in range(1, len(labels)):
            should_compare = labels[:i] != labels[i]
            if cell["low"] != cell["high"]:
                should_compare &= tiles[:i] != tiles[i]
            for j in comparator.screen(i, np.flatnonzero(should_compare)).tolist():
                if labels[j] != labels[i] and comparator.confirm(i, j):
                    _merge_components(labels, i, j)
        for i, j in comparator.late_links(labels):
            _merge_components(labels, i, j)
        yield from {edge for edge in zip(roots, labels.tolist()) if edge[0] != edge[1]}


def _merge_components(labels: np.ndarray, index: int, other_index: int) -> None:
    min_label, max_label = sorted([labels[index], labels[other_index]])
    labels[labels == max_label] = min_label
