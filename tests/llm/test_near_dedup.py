"""Tests for near-duplicate clustering against a brute-force reference. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    assign_random_ids,
    passes_through,
    mutate_words,
    words,
)
from tests.support import collect_sorted_rows


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return set(zip(*(tokens[i:] for i in range(min(width, len(tokens))))))


def reference_near_dedup(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            eligible_docs, 2
        )
        if 9 * len(left_shingles & right_shingles)
        >= 4 * (len(left_shingles) + len(right_shingles))
    ]
    components = find_connected_components(dict(rows), edges)
    return [
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(chunks=4, bits=10, max_distance=11)]
)
def test_signatures_within_max_distance_share_a_bucket_key(spark, method):
    rng, rows = random.Random(1), []
    signature_length = method.chunks * method.chunk_values
    # The worst case is when the differences are spread evenly across the chunks.
    interleaved_positions = sorted(
        range(signature_length), key=lambda position: position % method.chunk_values
    )
    for pair_id in range(40):
        signature = [rng.getrandbits(method.bits) for _ in range(signature_length)]
        flipped_positions = (
            rng.sample(interleaved_positions, signature_length)
            if pair_id
            else interleaved_positions
        )[: method.max_distance]
        for side in (0, 1):
            chunks = [0] * method.chunks
            for position, value in enumerate(signature):
                chunk_index, offset = divmod(position, method.chunk_values)
                chunks[chunk_index] |= (
                    value ^ (side and position in flipped_positions)
                ) << method.bits * offset
            rows.append((pair_id, chunks))
    bucket_keys = method.keys(
        spark.createDataFrame(rows, "doc_id long, sketch array<long>")
    ).collect()
    assert {
        pair_id for (pair_id, _), count in Counter(bucket_keys).items() if count > 1
    } == set(range(40))


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    base_doc = words(rng, 150)
    passage = words(rng, 60)
    long_doc = words(rng, 40_000)
    chain_words = words(rng, 400)
    boundary_doc = words(rng, 104)
    texts = [
        *(mutate_words(rng, base_doc, rng.randrange(7)) for _ in range(150)),
        *(words(rng, rng.randrange(25)) + passage for _ in range(40)),
        *(chain_words[start : start + 100] for start in range(0, 300, 9)),
        *(
            boundary_doc,
            boundary_doc[:84],
            boundary_doc[21:],
            long_doc,
            mutate_words(rng, long_doc, 50),
        ),
    ]
    rows = assign_random_ids(rng, [" ".join(text) for text in texts])
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "words two",
        "É",
        "é",
    ]
    edge_cases += ["ha " * count for count in range(1, 8)]
    rows += [*enumerate(edge_cases, 1000), (None, "two words"), rows[0]]
    rows += [
        (2000, "one text"),
        (2000, "another"),
        (2001, "another"),
        (1999, "one text"),
    ]

    clusters_df = find_near_duplicate_clusters(
        documents(spark, rows), tile_documents=16
    )
    assert Counter(collect_sorted_rows(clusters_df)) == Counter(
        reference_near_dedup(rows)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(3, "same"), (2, "same"), (4, None), (None, "same")]
    deduped = drop_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id for row in deduped} == {2, 4, None} and all(
        map(passes_through, deduped)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()
