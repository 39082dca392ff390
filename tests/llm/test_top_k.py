"""Tests for the top-k threshold algorithm against brute-force scoring."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.top_k import SortedShardIndex, quantize_embeddings, top_k
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

VECTOR = st.lists(st.integers(-2, 2), min_size=2, max_size=2)


def vectors(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def reference_top_k(query_id, query, candidates, k):
    scores = {
        vec_id: sum((x or 0) * (y or 0) for x, y in zip(query, vector))
        for vec_id, vector in candidates
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(VECTOR, min_size=30, max_size=90), VECTOR, st.integers(1, 5))
def test_early_termination_preserves_tie_breaking(rows, query, k):
    ids, scores, _ = SortedShardIndex(np.arange(len(rows)), np.array(rows)).search(
        np.array(query), 3, k
    )
    assert list(zip(ids, scores)) == reference_top_k(3, query, enumerate(rows), k)


def test_score_bound_prunes_most_rows_in_low_dimensions():
    rows = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    *_, rows_scanned = SortedShardIndex(np.arange(len(rows)), rows).search(
        np.array([5, -3, 1]), -1, 10
    )
    assert rows_scanned < len(rows) / 2


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(2)
    rows = [
        (vec_id, rng.choices([-3, 0, 1, 2, None], k=rng.choice([0, 3, 5, 5])))
        for vec_id in range(150)
    ]
    edge_cases = [(None, [9] * 5), (500, None), rows[0], rows[1]]
    candidates_df = vectors(spark, rows + edge_cases)
    result_df = top_k(
        candidates_df.filter("vec_id % 5 = 0"),
        candidates_df,
        4,
        shard_rows=40,
        block_rows=8,
    )
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *hit)
        for query_id, query in rows[::5]
        for rank, hit in enumerate(reference_top_k(query_id, query, rows, 4), 1)
    ]


def test_clamps_overflowing_scores_and_handles_fewer_than_k_candidates(spark):
    large_values_df = vectors(spark, [(0, [2**40]), (1, [2**40]), (2, [-3])])
    result_df = top_k(large_values_df.filter("vec_id = 0"), large_values_df)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -3 * 2**40),
    ]
    assert (
        top_k(large_values_df, vectors(spark, [])).isEmpty()
        and top_k(vectors(spark, []), large_values_df).isEmpty()
    )


def test_quantizes_only_finite_embeddings(spark):
    rows = [
        [0.5, -0.0001],
        None,
        [1.0, None],
        [float("nan")],
        [-float("inf")],
        [],
        [3e38],
    ]
    embedding_type = pa.list_(pa.float32())
    embeddings_df = table(
        spark, list(enumerate(rows)), vec_id=pa.int64(), embedding=embedding_type
    )
    assert collect_sorted_rows(quantize_embeddings(embeddings_df)) == [
        (0, [512, -1]),
        (5, []),
        (6, [2**63 - 1]),
    ]
