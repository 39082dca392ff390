"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tallyhouse.llm.language_id import fit_dictionaries, identify_languages
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.near_dedup import MinHash, find_near_duplicate_clusters
from tallyhouse.llm.packing import pack_best_fit
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from tallyhouse.llm.top_k import quantize_embeddings, top_k

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _checksummed_pieces(docs: DataFrame) -> DataFrame:
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY)
    pieces = tokenize_into_pieces(
        docs, vocabulary_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    return pack_best_fit(_checksummed_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the ``packing_layout`` with token ``ids``, as input to ``packing.build_sequences``."""
    return pack_best_fit(_checksummed_pieces(docs), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_layout(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every hundredth embedding."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a text hash."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on a 75% training split."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    dictionaries = fit_dictionaries(docs.filter("NOT held_out"))
    predictions = identify_languages(
        docs.select("doc_id", "held_out", "text"), dictionaries
    )
    return predictions.drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_clusters(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    plan = plan_mix(read_table(spark, folder, "documents"), **MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
