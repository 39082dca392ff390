"""Tests for line deduplication against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import ceil
from unittest.mock import patch

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    assign_random_ids,
    passes_through,
    mutate_words,
    words,
)


def reference_line_dedup(rows, threshold):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            word_set = set(line.encode().split())
            overlaps = (
                (len(word_set & other), len(word_set) + len(other))
                for other in seen_word_sets
            )
            if not any(
                overlap and overlap >= threshold * (total - overlap)
                for overlap, total in overlaps
            ):
                retained_lines.append(line)
            seen_word_sets.append(word_set)
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    for doc_id, text in rows:
        yield doc_id, *results.get(
            doc_id, (text, 0 if text is None else text.count("\n") + 1, 0)
        )


@pytest.mark.parametrize(("similarity", "block_lines"), [("0.8", 40), ("0.5", 2048)])
def test_line_dedup_matches_brute_force(spark, similarity, block_lines):
    rng = random.Random(1)
    base_line = words(rng, 30)
    long_line = words(rng, 30_000)
    boundary_line = words(rng, 10)
    lines = [
        *(words(rng, rng.randrange(12), vocabulary=14) for _ in range(400)),
        *(mutate_words(rng, base_line, rng.randrange(9)) for _ in range(400)),
        *(
            boundary_line,
            boundary_line[:8],
            boundary_line[3:],
            long_line,
            mutate_words(rng, long_line, 100),
            mutate_words(rng, long_line, 4000),
        ),
    ]
    lines = [rng.choice([" ", "\t", " \r\v\f"]).join(line) for line in lines]
    rng.shuffle(lines)
    rows = assign_random_ids(rng, ["\n".join(lines[start::60]) for start in range(60)])
    rows += [
        (900, None),
        (901, ""),
        (902, "\n \n \nA\na\nA\n"),
        (None, rows[0][1]),
        rows[1],
    ]

    deduped = remove_similar_lines(
        documents(spark, rows), float(similarity), block_lines
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in deduped
    )
    assert actual == Counter(reference_line_dedup(rows, Fraction(similarity)))
    assert all(map(passes_through, deduped))


@pytest.mark.parametrize("similarity", ["0.8", "0.3"])
def test_matches_lines_at_similarity_threshold_across_lengths(spark, similarity):
    rng, threshold, lines = random.Random(3), Fraction(similarity), []
    for size in range(1, 170):
        min_size = ceil(size * threshold)
        min_overlap = ceil(2 * size * threshold / (1 + threshold))
        for num_shared, num_unique in [
            (min_size, 0),
            (min_size - 1, 0),
            (min_overlap, size - min_overlap),
        ]:
            line = words(rng, size, vocabulary=10**12)
            lines += [
                line,
                line[:num_shared] + words(rng, num_unique, vocabulary=10**12),
            ]
    rows = assign_random_ids(rng, [" ".join(line) for line in lines])

    deduped = remove_similar_lines(documents(spark, rows), float(similarity)).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in deduped
    )
    assert actual == Counter(reference_line_dedup(rows, threshold))


def test_length_filter_prunes_candidates_sharing_a_prefix_token(spark):
    sketches_df = spark.range(5000).selectExpr(
        "id AS serial",
        "shiftleft(2, int(id % 5)) - 1 AS size",
        "xxhash64(if(id = 4999, 4L, id)) AS all_bits",
        "0L AS half_bits",
        "array(7) AS prefix",
    )
    with Scratch(spark) as scratch:
        candidates_df = line_dedup._find_candidates(
            sketches_df, Fraction("0.8"), 2048, scratch
        )
        assert sorted(row.serial for row in candidates_df.collect()) == [4, 4999]


@pytest.mark.parametrize("counter_bits", [1, 5])
def test_ranks_words_rarest_first_without_32_bit_collisions(spark, counter_bits):
    bucket_width = 2 ** (32 - counter_bits)
    bucket_starts = random.Random(2).sample(
        range(-(2**31), 2**31, bucket_width), 2**counter_bits
    )
    hashes_rarest_first = [
        start + offset for start in bucket_starts for offset in (0, 1, bucket_width - 1)
    ]
    rows = [
        (word_hash, [word_hash])
        for i, word_hash in enumerate(hashes_rarest_first)
        for _ in range(i // 3 + 1)
    ]
    hashed_df = spark.createDataFrame(rows, "place int, hashes array<int>")
    rarity_table = line_dedup._build_rarity_table(hashed_df, counter_bits)
    sketches_df = line_dedup._build_sketches(
        hashed_df, rarity_table, counter_bits, Fraction(1)
    )
    hash_by_token = dict(sketches_df.selectExpr("prefix[0]", "place").collect())
    assert [
        hash_by_token[token] for token in sorted(hash_by_token)
    ] == hashes_rarest_first
    assert dict(sketches_df.dtypes)["prefix"] == "array<int>"


def test_splits_words_on_each_ascii_whitespace_character(spark):
    lines = [f" a{space}b{space}{space}c" for space in " \t\v\f\r\xa0\x1f"]
    (row,) = remove_similar_lines(
        documents(spark, [(1, "\n".join(lines))]), 1
    ).collect()
    assert row.text.split("\n") == [lines[0], *lines[-2:]]


def test_empty_input_returns_no_rows_and_plans_avoid_python_udfs_and_cross_joins(
    spark, capsys
):
    original_keep = Scratch.keep

    def explain_and_keep(scratch, df, **options):
        df.explain()
        return original_keep(scratch, df, **options)

    with patch.object(Scratch, "keep", explain_and_keep):
        result_df = remove_similar_lines(documents(spark, []).checkpoint())
    result_df.explain()
    plans = capsys.readouterr().out
    assert result_df.isEmpty() and "LeftSemi" in plans
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    # Projecting the rarity table as a separate column would copy its counters into every row.
    assert "Subquery" in plans and not re.search(r"\] AS rarity#", plans)
