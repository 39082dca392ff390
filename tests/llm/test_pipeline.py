"""Tests for the corpus pipeline stages, chained and in isolation. All texts are synthetic."""

import random
import string
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.packing import build_sequences
from tallyhouse.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY
from tallyhouse.llm.tokens import get_vocabulary_path
from tests.llm.corpus import passes_through, table


def write_documents(spark, output_dir, rows):
    string_type, long_type = pa.string(), pa.int64()
    docs_df = table(
        spark,
        rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    return docs_df.columns


def count_tokenized_docs(docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    return Counter(
        (
            row.doc_id,
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        )
        for row in docs
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    lexicons = {
        lang: ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(200)]
        for lang in ("north", "south")
    }

    def make_text(lang, num_words=60):
        return " ".join(rng.choices(lexicons[lang], k=num_words))

    texts = {
        doc_id: make_text("south" if doc_id % 2 else "north") for doc_id in range(20)
    }
    rows = [
        (doc_id, text, "south" if doc_id % 2 else "north", "web", 0)
        for doc_id, text in texts.items()
    ]
    unique_line = make_text("north")
    first_doc_words = texts[0].split()
    rewrapped_text = "\n".join(
        " ".join(first_doc_words[start : start + 10]) for start in range(0, 60, 10)
    )
    duplicate_row = (25, make_text("south"), None, None, None)
    rows += [
        (20, None, "north", "web", None),
        (21, "12345", "north", "web", 5),
        (22, texts[2], None, "web", 0),
        (23, f"{texts[4]}\n{unique_line}", None, "web", 0),
        (24, rewrapped_text, None, "web", 0),
        duplicate_row,
        duplicate_row,
        (None, make_text("south", 5000), None, None, None),
    ]
    columns = write_documents(spark, tmp_path, rows)
    stage_inputs = []

    def capture_input(stage):
        return lambda *args: stage_inputs.append(args[1].collect()) or stage(*args)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    with patch.object(corpus_pipeline, "STAGES", stages):
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
    chunks = packed_df.collect()

    assert all(
        row.__fields__ == columns and passes_through(row)
        for docs in stage_inputs
        for row in docs
    )
    ids_by_stage = [{row.doc_id for row in docs} for docs in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{20, 21}, {22}, {24}]
    (deduped_doc,) = (row for row in stage_inputs[2] if row.doc_id == 23)
    assert (deduped_doc.text, deduped_doc.n_chars, deduped_doc.lang) == (
        unique_line,
        len(unique_line),
        "north",
    )

    copy_counts = Counter(row.doc_id for row in stage_inputs[-1])
    assert all(copy_counts[doc_id] == 2 for doc_id in texts)
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == copy_counts
    assert max(row.piece for row in chunks) > 1

    # Training tokens are recoverable from the output alone, even for the line-deduplicated document.
    training_segments = Counter(
        (doc_id, *np.frombuffer(row.ids, "<u4")[offset : offset + length].tolist())
        for row in build_sequences(packed_df).collect()
        for offset, length, doc_id in row.segments
        if doc_id is not None
    )
    assert training_segments == count_tokenized_docs(
        row for row in stage_inputs[-1] if row.doc_id is not None
    )
    assert all(len(row.ids) == 4 * row.length for row in chunks)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("language_id", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3, None]),
        ("near_dedup", [1, 2, 3, 3, None]),
        ("source_mixing", [3, 3, 3, 3, None]),
        ("best_fit_packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, ids):
    text = "skarn vold hekla brimur "
    duplicate_row = (3, text, "north", "a", 0)
    rows = [
        (1, None, None, "c", None),
        (2, "", "north", "c", 0),
        duplicate_row,
        duplicate_row,
    ]
    write_documents(spark, tmp_path, [*rows, (None, text * 2, None, None, None)])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_empty_input_returns_no_chunks(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
