"""Tests for tokenization, chunking and sequence packing. All texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from tests.llm.corpus import documents, passes_through, table
from tests.support import read_parquet_rows

TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "It's  1,250 CAFÉS ́x ΟΔΟΣ a b\x1cc <|endoftext|>! \U0001f4e6"),
    (5, "again"),
    (5, "again"),
    (None, "no id"),
    (6, "many words, " * 3000),
    (7, "x" * 5000),
]


def reference_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(packed_rows, capacity):
    """Assert that no sequence has gaps or exceeds capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, vocabulary):
    chunks_df = tokenize_into_pieces(
        documents(spark, TEXTS), get_vocabulary_path(vocabulary), 1, 500
    )
    assert Counter(map(tuple, chunks_df.collect())) == Counter(
        reference_chunks(TEXTS, vocabulary, 500)
    )


def test_packed_sequences_preserve_all_chunks(spark):
    vocabulary = queries.PACKING_VOCABULARY
    chunks_df = tokenize_into_pieces(
        documents(spark, TEXTS), get_vocabulary_path(vocabulary), 1, 500
    )
    actual = Counter(
        (doc_id, row.ids[4 * offset : 4 * (offset + length)])
        for row in packing.build_sequences(
            packing.pack_best_fit(chunks_df, 500)
        ).collect()
        for offset, length, doc_id in row.segments
    )
    assert actual == Counter(
        (row[0], row[-1]) for row in reference_chunks(TEXTS, vocabulary, 500)
    )


def test_assigns_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [9, 8, 7, 6, 4, 3, 2, 1, 10, None, 0, 11]
    rows = packing.pack_best_fit(
        table(spark, list(zip(lengths)), length=pa.int32()), 10
    ).collect()
    sequence_by_length = {row.length: row.sequence_id for row in rows}
    assert all(
        sequence_by_length[length] == sequence_by_length[10 - length]
        for length in range(1, 5)
    )
    assert [sequence_by_length[length] for length in (None, 0, 11)] == [None] * 3
    assert count_sequences([row for row in rows if row.offset is not None], 10) == 5
    assert all(passes_through(row, "offset") for row in rows)


@pytest.mark.parametrize(
    "sizes", [[7], [1] * 20 + list(range(1, 65))], ids=["tied", "mixed"]
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, sizes):
    lengths = random.Random(1).choices(sizes, k=1500)
    rows = packing.pack_best_fit(
        table(spark, list(zip(lengths)), length=pa.int64()), 64
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_sequences(rows, 64) <= 1.01 * best_fit_decreasing(lengths, 64)


def test_range_partitioning_avoids_skew_for_equal_size_chunks(spark):
    unassigned_df = spark.range(16_000).selectExpr(
        "id serial", "5 size", "bigint(NULL) sequence_id"
    )
    partitioned_df = packing._range_partition_slots_and_pieces(
        unassigned_df, packing._Census.of(unassigned_df, 10), 10
    )
    partition_sizes = [
        row["count"] for row in partitioned_df.groupBy("range").count().collect()
    ]
    assert len(partition_sizes) > 8 and max(partition_sizes) < 1.3 * 16_000 / len(
        partition_sizes
    )


def test_empty_input_returns_no_chunks(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()


def test_sample_data_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = queries.packed_documents(spark, sample_dir).collect()
    texts = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = reference_chunks(texts, queries.PACKING_VOCABULARY, 4096)
    assert {row[:5] for row in rows} == {
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    }
    assert count_sequences(rows, 4096) <= 1.01 * sum(row.length for row in rows) / 4096
