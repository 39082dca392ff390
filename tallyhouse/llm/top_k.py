"""Exact top-k inner-product search with Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks. Each task sorts one shard along
every dimension. For each query in one block, it scans the sorted lists in the direction given by
the sign of each query component and fully scores each new row. The values at the current depth give
an upper bound on the score of every unvisited row, so the scan stops as soon as that bound can't
beat the k-th result. The per-shard top-k results are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

INITIAL_DEPTH = 8
INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Scale and floor each ``embedding``, returning ``vec_id`` and an integer ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, breaking ties by smallest id.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query never matches its own id.
    Rows with a null id or vector are dropped, and rows are deduplicated by id, keeping the greatest
    vector. Null or missing components count as 0, and scores are clamped to the int64 range. If
    either input is empty, so is the result. Each task holds about ``shard_rows`` candidates and
    ``block_rows`` queries.
    """
    num_shards = max(1, -(-candidates.count() // shard_rows))
    num_blocks = max(1, -(-queries.count() // block_rows))
    cogrouped = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        _partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        lambda block, shard: _search_cell(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return shard_results.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedShardIndex:
    """Index of one shard's rows, sorted in descending and ascending order on every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.stack([ascending[:, ::-1], ascending])

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of rows visited."""
        dimensions = np.arange(len(query))
        directions = (query < 0).astype(int)
        unvisited = self.ids != query_id
        ids = self.ids[:0]
        scores = self.vectors[:0] @ query
        depth, next_depth = 0, INITIAL_DEPTH
        while unvisited.any():
            upper_bound = (
                self.vectors[self.lists[directions, dimensions, depth], dimensions]
                @ query
            )
            # Compare strictly: an unvisited row that ties the k-th score could still win on id.
            if len(ids) == k and scores[-1] > upper_bound:
                break
            in_range = np.zeros_like(unvisited)
            in_range[self.lists[directions, dimensions, depth:next_depth]] = True
            new_rows = np.flatnonzero(in_range & unvisited)
            unvisited[new_rows] = False

            new_scores = self.vectors[new_rows] @ query
            meets_cutoff = new_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.concatenate([ids, self.ids[new_rows[meets_cutoff]]])
            scores = np.concatenate([scores, new_scores[meets_cutoff]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            depth, next_depth = next_depth, 2 * next_depth
        return ids, scores, int((~unvisited).sum())


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Deduplicate and hash-partition rows by id, then replicate to each opposite-side partition."""
    valid = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    deduped = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    partitioned = deduped.withColumn(
        partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    )
    replicated = partitioned.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return replicated.groupBy("block", "shard")


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = []
    if len(block) and len(shard):
        lengths = [
            pc.list_value_length(table["vector"]).to_numpy() for table in (block, shard)
        ]
        width = max(1, *(int(table_lengths.max()) for table_lengths in lengths))
        queries = _to_matrix(block, lengths[0], width)
        vectors = _to_matrix(shard, lengths[1], width)
        if _max_abs_value(queries) * _max_abs_value(vectors) * width > INT64_INFO.max:
            queries = queries.astype(object)
            vectors = vectors.astype(object)
        index = SortedShardIndex(shard["vec_id"].to_numpy(), vectors)
        for query_id, query in zip(block["vec_id"].to_pylist(), queries):
            ids, scores, _ = index.search(query, query_id, k)
            results += [
                (query_id, *hit)
                for hit in zip(ids, scores.clip(INT64_INFO.min, INT64_INFO.max))
            ]
    columns = np.array(results, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, lengths: np.ndarray, width: int) -> np.ndarray:
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).fill_null(0)
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))
