"""Tests for joining the corpus to decision tables too large to broadcast. All texts are synthetic."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import frames
from tallyhouse.llm.frames import identity, join_with_prefilter, build_bloom_filter
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, passes_through, words


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(spark, how):
    docs_df = spark.range(600).selectExpr(
        "int(nullif(id % 500 - 50, 7)) AS doc_id", "id AS place"
    )
    decisions_df = spark.range(90).selectExpr(
        "nullif(id % 80 * 9 - 90, 0) AS doc_id", "id AS verdict"
    )
    actual_df = join_with_prefilter(docs_df, decisions_df, "doc_id", how)
    expected_df = docs_df.join(decisions_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_identity_join_key_is_null_safe(spark):
    keys_df = documents(spark, [(None, "a"), (1, None), (1, "a"), (None, None)]).select(
        identity()
    )
    null_id_df = keys_df.filter("identity.doc_id IS NULL")
    assert (
        join_with_prefilter(keys_df, null_id_df, "identity", "left_semi").count() == 2
    )
    assert (
        join_with_prefilter(keys_df, keys_df.limit(0), "identity", "left_anti").count()
        == 4
    )


@pytest.mark.parametrize(
    ("most_pages", "strays"), [(frames.MOST_PAGES, 0.04), (1, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_pages, strays
):
    monkeypatch.setattr(frames, "MOST_PAGES", most_pages)
    filtered_df = spark.range(200_000).filter(
        build_bloom_filter(spark.range(0, 200_000, 10), "id")
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 20_000 and false_positives < strays * 180_000


def test_removes_repeated_passages(spark):
    passage = " ".join(words(random.Random(1), 60))
    rows = [
        (1, passage),
        (2, f"before {passage} after"),
        (3, None),
        (4, "clean"),
        (None, passage),
    ]
    deduped = remove_repeated_passages(documents(spark, rows), crowd=1).collect()
    assert len(deduped) == len(rows) and all(
        passes_through(row, "spans") for row in deduped
    )
    assert {row.doc_id: row.text for row in deduped} == dict(rows) | {2: "before after"}


def test_drops_near_duplicates(spark):
    text = " ".join(words(random.Random(2), 100))
    rows = [(1, text), (2, f"{text} more"), (3, None), (4, "clean"), (None, text)]
    deduped = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduped) == Counter([1, 3, 4, None])
    assert all(map(passes_through, deduped))


def test_removes_similar_lines(spark):
    line = " ".join(words(random.Random(3), 12))
    rows = [(1, line), (2, f"own line\n{line} more"), (3, None), (None, line)]
    deduped = remove_similar_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in deduped} == dict(rows) | {2: "own line"}
