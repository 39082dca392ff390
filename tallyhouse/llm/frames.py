"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    to_json,
    xxhash64,
)

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import Scratch

BROADCAST_BYTES = 32 << 20
# Each Bloom filter page is a fixed-size Spark bitmap. The page limit caps a filter at 16 MB.
PAGE_BITS = 32768
MOST_PAGES = 4096
BITS_PER_KEY = 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide shared scratch storage for an operator's steps, and delete it on exit.

    Every step materializes its output, so its shuffle files are no longer needed. Eager shuffle
    cleanup limits disk usage to that of the largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it fits in ``BROADCAST_BYTES``.

    A larger table is returned unchanged for a regular shuffle join.
    """
    return (
        broadcast(materialized_df)
        if _is_broadcastable(materialized_df)
        else materialized_df
    )


def join_with_prefilter(
    rows: DataFrame, materialized_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the corpus to a materialized lookup table, shuffling only rows that may match.

    A table within ``BROADCAST_BYTES`` is broadcast. For a larger one, only its Bloom filter is:
    rows that it rejects have no match and skip the shuffle, and the rest are shuffled and joined.
    ``how`` is inner, left, left_semi or left_anti, and the result equals that of a regular join.
    """
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    if _is_broadcastable(materialized_df):
        return rows.join(broadcast(materialized_df), key, how)
    may_match = build_bloom_filter(materialized_df, key)
    joined = rows.filter(may_match).join(materialized_df, key, how)
    return union_by_name(joined, rows.filter(~may_match)) if keeps_unmatched else joined


def build_bloom_filter(materialized_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter of a table's keys and return a membership predicate on column ``key``.

    Each key sets one hashed bit. The false positive rate is about 3% for up to four million rows.
    The filter size is capped there, so the rate reaches about 50% at a hundred million.
    """
    n_pages = min(materialized_df.count() * BITS_PER_KEY // PAGE_BITS + 1, MOST_PAGES)
    # Cast first, because equal numbers of different types hash differently.
    key_hash = xxhash64(col(key).cast(materialized_df.schema[key].dataType))
    page = (shiftrightunsigned(key_hash, 32) % n_pages).cast("int")
    bit = pmod(key_hash, lit(PAGE_BITS))

    populated_pages = materialized_df.groupBy(page.alias("id")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )
    all_pages = materialized_df.sparkSession.range(n_pages, numPartitions=1).join(
        populated_pages, "id", "left"
    )
    bitmaps = all_pages.agg(
        expr("sort_array(collect_list(struct(id, bits))).bits")
    ).scalar()
    byte = substr(get(bitmaps, page), shiftright(bit, 3).cast("int") + 1, lit(1))
    is_set = bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return coalesce(is_set, lit(False))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so that filters don't re-evaluate it."""
    return explode(array(column))


def identity(columns: Sequence[str] = ("text",)) -> Column:
    """Build a compact document join key that also works for null or duplicate ids."""
    hashes = [xxhash64(column).alias(f"{column}_hash") for column in columns]
    return struct(col("doc_id").cast("long").alias("doc_id"), *hashes).alias("identity")


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_row_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and add results, replacing input columns of the same name."""
    input_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.select("row.*").columns
    }
    result_columns = {name: column.alias(name) for name, column in results.items()}
    return rows.select(*(input_columns | result_columns).values())


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    size_bytes = materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return (size_bytes or 0) <= BROADCAST_BYTES
