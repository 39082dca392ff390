"""Tests for language identification: held-out accuracy and edge cases."""

import random
import zlib

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.corpus import documents, passes_through, table
from tests.support import read_parquet_rows

# Two synthetic languages.
LEXICONS = {
    "north": "skarn vold hekla brimur tjorn fjell snorri ulfur".split(),
    "south": "amara soleo lunita piazza dolce ventana corazon oliva".split(),
}


def make_text(lang, num_words, seed=0):
    return " ".join(random.Random(seed).choices(LEXICONS[lang], k=num_words))


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id for row in rows} == set(labels) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    training_rows = [
        (lang, make_text(lang, 60, seed)) for lang in LEXICONS for seed in range(20)
    ]
    training_rows += [
        ("south", "oliva"),
        (None, "skarn"),
        ("east", None),
        ("east", "123"),
    ]
    dictionaries = fit_dictionaries(make_labelled_df(spark, training_rows))
    assert list(dictionaries) == ["south", "north"]

    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 + 3 = ½ …": ("und", True),
        "qqq": ("south", True),
        make_text("north", 30, 99).upper(): ("north", False),
        make_text("north", 2000) + " " + make_text("south", 200_000): ("south", False),
    }
    rows = [(None, text) for text in expected] * 2
    predictions = identify_languages(documents(spark, rows), dictionaries).collect()
    assert len(predictions) == len(rows) and all(
        passes_through(row, "score") for row in predictions
    )
    assert all(
        (row.lang_pred, row.rejected) == expected[row.text] for row in predictions
    )


def test_fits_single_language_from_duplicate_documents(spark):
    duplicates_df = make_labelled_df(spark, [("north", make_text("north", 200))] * 400)
    dictionaries = fit_dictionaries(duplicates_df, sample_documents=1)
    docs_df = documents(
        spark, [(1, make_text("north", 30, 5)), (2, make_text("south", 30))]
    )
    predictions = identify_languages(docs_df, dictionaries).collect()
    assert {row.doc_id: row.rejected for row in predictions} == {1: False, 2: True}


def test_handles_empty_training_data_and_empty_input(spark):
    assert fit_dictionaries(make_labelled_df(spark, [])) == {}
    assert (
        identify_languages(documents(spark, [(1, "vold")]), {}).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), {"north": b"vold"}).isEmpty()


def test_filtering_predictions_does_not_evaluate_udf_twice(spark, capsys):
    predictions_df = identify_languages(
        documents(spark, [(1, "vold")]), {"north": b"vold"}
    )
    predictions_df.filter("NOT rejected").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(
            make_labelled_df(spark, [("north", "vold"), ("south", "oliva")]),
            max_languages=1,
        )
