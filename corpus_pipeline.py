"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any others. Empty input yields
empty output, and each operator documents how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm.frames import pack_row, unpack_row_with_results, workspace
from tallyhouse.llm.language_id import fit_dictionaries, identify_languages
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import MIX, packed_pieces, read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on the labelled documents and set ``lang`` to the prediction.

    Documents without a confident prediction are dropped, including null texts and texts with no
    letters. If no document is labelled, all are dropped.
    """
    predictions = identify_languages(
        docs.select("text", pack_row()), fit_dictionaries(docs)
    )
    return unpack_row_with_results(
        predictions.filter("NOT rejected"), lang=col("lang_pred")
    )


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that become blank as a result."""
    deduped = remove_similar_lines(docs.select("doc_id", "text", pack_row()))
    filtered = deduped.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return unpack_row_with_results(
        filtered, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster; texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to its source weight, preserving its id."""
    return unpack_row_with_results(
        mix_sources(docs.select("doc_id", "source", "text", pack_row()), **MIX)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, including duplicates, with its position in a sequence.

    Rows include their token ``ids``, so ``packing.build_sequences`` needs no other input.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a folder's ``documents``, materializing to Parquet between stages."""
    *document_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with workspace(spark) as scratch:
        for _, stage in document_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return last_stage(spark, docs, sf_dir)
