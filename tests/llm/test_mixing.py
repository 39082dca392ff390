"""Tests for source mixing: hand-computed targets and how closely sampling matches them."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import passes_through, table
from tests.support import collect_sorted_rows, read_parquet_rows


def make_source_docs_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def make_corpus(words_by_source):
    """Generate synthetic documents of 1 to 19 words that sum to each source's word count."""
    rng, rows = random.Random(1), []
    for source, total_words in words_by_source.items():
        for _ in range(total_words // 20):
            size = rng.randrange(1, 20)
            rows += [
                (len(rows), source, "w\n" * size),
                (len(rows) + 1, source, " w" * (20 - size)),
            ]
    return rows


def test_redistributes_excess_and_approximates_source_targets(spark):
    rows = make_corpus({"B": 1000, "a": 1200, "b": 4000, None: 3800})
    rows += [(None, "c", None), (-1, "c", " "), (-2, "a", None)]
    plan_df = plan_mix(make_source_docs_df(spark, rows), (5, 2, 1), volume=1.5)
    # B and then a hit their caps, and c has no words. The remaining 10,600 of 15,000 are split 1:2.
    targets = {"B": 2000, "a": 2400, "b": 10_600 / 3, "c": 0, None: 21_200 / 3}

    sampled_words = Counter()
    plan_rows = plan_df.collect()
    for row in plan_rows:
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / (row.source_size or 1)
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
        sampled_words[row.source] += row.size * row.copies
    assert len(plan_rows) == len(rows)
    assert all(
        abs(sampled_words[source] - target) <= 19 for source, target in targets.items()
    )

    reordered_plan_df = plan_mix(
        make_source_docs_df(spark, rows[::-1]).repartition(7), (5, 2, 1), volume=1.5
    )
    assert collect_sorted_rows(reordered_plan_df) == collect_sorted_rows(plan_df)


def test_emits_planned_number_of_copies(spark):
    long_text = "w " * 300_000
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, long_text),
        (2, None, None),
        (3, "z", "w"),
    ]
    mixed = mix_sources(
        make_source_docs_df(spark, rows), {"a": 1, None: 0.5}, volume=9, max_copies=3
    ).collect()
    assert Counter((row.doc_id, row.copy) for row in mixed) == {
        (doc_id, copy_index): 2 if doc_id == 1 else 1
        for doc_id in (1, 2, None)
        for copy_index in range(3)
    }
    assert all(map(passes_through, mixed))


def test_sample_data_mix_is_within_one_document_of_each_target(spark, sample_dir):
    documents = read_parquet_rows(sample_dir, "documents")
    plan_pdf = queries.source_mix(spark, sample_dir).toPandas()
    word_counts = {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in documents
    }
    assert (
        dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == word_counts
        and (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    )
    source_stats = plan_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * sum(word_counts.values()))
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_source_docs_df(spark, []), (1,)).isEmpty()
