"""Tests for substring deduplication against a brute-force reference. All texts are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.substring_dedup import find_long_matches, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    assign_random_ids,
    passes_through,
    mutate_words,
    words,
)

TWO_WORD_VOCAB_SEQUENCES = st.lists(st.sampled_from([b"a", b"b"]), max_size=40)


def sliding_windows(tokens, width):
    return enumerate(zip(*(tokens[i:] for i in range(width))))


def reference_substring_dedup(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for _, window in sliding_windows(tokens, width):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, tokens in tokenized_docs:
        duplicate_positions = set()
        for start, window in sliding_windows(tokens, width):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                duplicate_positions.update(range(start, start + width))
        retained_words = tuple(
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        )
        yield doc_id, len(tokens), len(duplicate_positions), retained_words


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TWO_WORD_VOCAB_SEQUENCES, TWO_WORD_VOCAB_SEQUENCES, st.integers(1, 6))
def test_matches_cover_exactly_the_shared_windows(text, reference, width):
    reference_windows = {window for _, window in sliding_windows(reference, width)}
    shared_starts = [
        start
        for start, window in sliding_windows(text, width)
        if window in reference_windows
    ]
    matched_positions = []
    for start, length, source_start in find_long_matches(text, reference, width):
        assert (
            text[start : start + length]
            == reference[source_start : source_start + length]
        )
        matched_positions += range(start, start + length)
    assert matched_positions == sorted(
        {start + offset for start in shared_starts for offset in range(width)}
    )


@pytest.mark.parametrize(("width", "crowd"), [(9, 3), (50, 8)])
def test_substring_dedup_matches_brute_force(spark, width, crowd):
    rng = random.Random(width)
    passage = words(rng, width + 3)
    base_doc = words(rng, 300)
    long_doc = words(rng, 60_000)
    texts = [
        *(
            words(rng, rng.randrange(40)) + passage + words(rng, n % 30)
            for n in range(40)
        ),
        *(mutate_words(rng, base_doc, rng.randrange(8)) for _ in range(25)),
        *(words(rng, 60, vocabulary=2) for _ in range(10)),
        *(["ha", "ho"] * n for n in (width // 2, width, 700)),
        *(
            passage[: width - 1],
            passage[:width],
            passage[:width],
            long_doc,
            mutate_words(rng, long_doc, 30),
        ),
    ]
    rows = assign_random_ids(
        rng, [rng.choice([" ", "\n", " \t\r"]).join(text) for text in texts]
    )
    duplicate_text = " ".join(base_doc)
    rows += [
        (900, None),
        (901, ""),
        (None, duplicate_text),
        (902, duplicate_text),
        (902, duplicate_text),
        (903, duplicate_text.upper()),
    ]
    rows += [(904, " ".join(words(rng, 5) + passage[::-1])) for _ in range(2)]

    deduped = remove_repeated_passages(documents(spark, rows), width, crowd).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in deduped
    ) == Counter(reference_substring_dedup(rows, width))

    words_by_doc = {doc_id: (text or "").split() for doc_id, text in rows}
    for row in deduped:
        assert passes_through(row, "spans") and (row.text is None) == (
            row.doc_id == 900
        )
        for start, length, source_id, source_start in row.spans:
            assert source_id < row.doc_id
            assert (
                words_by_doc[row.doc_id][start:][:length]
                == words_by_doc[source_id][source_start:][:length]
            )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
