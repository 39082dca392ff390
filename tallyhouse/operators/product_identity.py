"""Entity resolution for product ids and names, which don't map one-to-one in source data."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import skew_aware_join, union_by_name
from tallyhouse.sources.scratch import keep

# Short words and words with digits are often codes or sizes, so differences aren't treated as typos.
MIN_TYPO_WORD_LENGTH = 5
LETTERS_ONLY_PATTERN = r"^[\p{L}\p{M}]+$"

# Names that sources use for an unknown product, normalised to lower-case words.
PLACEHOLDER_NAMES = (
    "misc",
    "miscellaneous",
    "n a",
    "none",
    "other",
    "tbd",
    "unknown",
    "unknown item",
    "unknown product",
    "unlisted",
    "unlisted item",
)


def product_identity_groups(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each product id to a group of ids linked directly or transitively by shared names."""
    name = nullif(col("product_name"), lit("")).alias("name")
    pairs = union_by_name(
        lines.select("product_id", name), products.select("product_id", name)
    )
    pairs = keep(pairs.dropna(subset="product_id").distinct())
    components = find_connected_components(pairs, "product_id", "name")
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    product_groups = (
        pairs.groupBy("product_id")
        .agg(count("name").alias("name_count"))
        .join(components, "product_id", "left")
        .withColumn("group_id", coalesce("root", "product_id"))
    )
    return skew_aware_join(product_groups, group_sizes, "group_id").selectExpr(
        "product_id", "group_id", "1 + coalesce(others, 0) AS group_size", "name_count"
    )


def resolve_product_names(
    lines: DataFrame,
    products: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """For each id with several names, separate spelling variants from products that share the id.

    Names are spelling variants if they differ only in case, spacing, punctuation and Unicode form,
    or also by a one-letter typo after the first letter of a longer word. The difference isn't a
    typo if other products use both words. Blank names and ``placeholders`` (given as lower-case
    words) don't identify a product.

    The product with the stored name, or else the most lines, keeps the id. Any other product is
    assigned ``<id>~<hash of its name>``. The result has one row per id and name, and can be joined
    to the lines on both columns to correct them:

    - ``line_count``, ``is_stored``: how many lines use the name, and whether the dimension has it.
    - ``verdict``: ``main``, ``spelling`` (of the main name), ``placeholder`` or ``other_product``.
    - ``resolved_product_id``, ``resolved_name``: the canonical id and name.
    - ``decision``: ``merge`` if the id resolves to one product, otherwise ``split``.
    """
    all_names = keep(_get_name_variants(lines, products, placeholders))
    ambiguous_ids = all_names.groupBy("product_id").count().filter("count > 1")
    names = keep(skew_aware_join(all_names, ambiguous_ids, "product_id", "semi"))
    names = _with_spelling_root(names, _canonical_name_words(all_names))

    def select_canonical_name(name_column: str, *extra_columns: str) -> Column:
        """Select a name by priority: non-placeholder, stored, most frequent, first in sort order."""
        priority = ["is_placeholder", ~col("is_stored"), -col("line_count")]
        return F.min(struct(*priority, name_column, *extra_columns))

    clusters = names.groupBy("product_id", "root", "is_placeholder").agg(
        select_canonical_name("product_name")["product_name"].alias("best_spelling"),
        bool_or("is_stored").alias("is_stored"),
        F.sum("line_count").alias("line_count"),
    )
    id_summaries = clusters.groupBy("product_id").agg(
        select_canonical_name("best_spelling", "root").alias("main"),
        count_if(~col("is_placeholder")).alias("products"),
    )
    names = skew_aware_join(names, clusters.select("root", "best_spelling"), "root")

    is_other_product = ~col("is_placeholder") & (col("root") != col("main.root"))
    new_id = concat("product_id", lit("~"), F.hex(xxhash64("best_spelling")))
    return skew_aware_join(names, id_summaries, "product_id").select(
        "product_id",
        "product_name",
        "line_count",
        "is_stored",
        when(col("product_name") == col("main.best_spelling"), "main")
        .when(col("is_placeholder"), "placeholder")
        .when(is_other_product, "other_product")
        .otherwise("spelling")
        .alias("verdict"),
        when(is_other_product, new_id)
        .otherwise(col("product_id"))
        .alias("resolved_product_id"),
        when(is_other_product, col("best_spelling"))
        .otherwise(col("main.best_spelling"))
        .alias("resolved_name"),
        when(col("products") > 1, "split").otherwise("merge").alias("decision"),
    )


def _get_name_variants(
    lines: DataFrame, products: DataFrame, placeholders: Sequence[str]
) -> DataFrame:
    """Return the distinct names of each id, with their line count and whether they are stored.

    ``plain`` is the name normalised to lower-case words; ``form`` is a hash of the id and ``plain``.
    """

    @arrow_udf("string")
    def normalise_nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    keys = ["product_id", "product_name"]
    occurrences = union_by_name(
        lines.select(keys), products.select(*keys, lit(True).alias("stored"))
    )
    lowercase_name = lower(normalise_nfkd(make_valid_utf8("product_name")))
    return (
        occurrences.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count_if(col("stored").isNull()).alias("line_count"),
            (count("stored") > 0).alias("is_stored"),
        )
        .withColumn(
            "plain", trim(regexp_replace(lowercase_name, r"[^\p{L}\p{M}\p{N}]+", " "))
        )
        .withColumn("is_placeholder", col("plain").isin("", *placeholders))
        .withColumn("form", md5(concat_ws("\n", "product_id", "plain")))
    )


def _canonical_name_words(names: DataFrame) -> DataFrame:
    """Tokenise each product's stored or most frequent name, with the min and max id per word."""
    priority = struct(~col("is_stored"), -col("line_count"), "plain")
    canonical_names = names.filter("NOT is_placeholder").groupBy("product_id")
    canonical_names = canonical_names.agg(F.min(priority)["plain"].alias("plain"))
    words = canonical_names.select(
        "product_id", explode(split("plain", " ")).alias("word")
    )
    return words.groupBy("word").agg(
        expr("array(min(product_id), max(product_id)) AS users")
    )


def _with_spelling_root(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a ``root`` column shared by all spelling variants of one product under one id.

    Two names share a match key (``tie``) if they differ in only one word, and that word matches
    after deleting at most one letter from each. This avoids pairwise comparisons. A name's hash is
    the XOR of its word hashes, so one word can be removed without rehashing the name.
    """
    hashes = (
        "transform(split(plain, ' '), (word, position) -> xxhash64(word, position))"
    )
    forms = (
        names.filter("NOT is_placeholder")
        .select("form", "product_id", "plain")
        .distinct()
    )
    forms = forms.withColumn(
        "whole", expr(f"aggregate({hashes}, 0L, (sum, one) -> sum ^ one)")
    )
    words = forms.select("*", posexplode(split("plain", " ")).alias("position", "word"))
    words = words.filter(col("word").rlike(LETTERS_ONLY_PATTERN)).drop("plain")

    deletions = (
        "transform(sequence(2, len(word)), letter -> overlay(word, '', letter, 1))"
    )
    variants = f"array_append(if(len(word) >= {MIN_TYPO_WORD_LENGTH}, {deletions}, array()), word)"
    match_keys = skew_aware_join(words, vocabulary, "word").withColumn(
        "variant", explode(expr(variants))
    )
    match_keys = keep(
        match_keys.selectExpr(
            "form",
            "struct(product_id, xxhash64(whole ^ xxhash64(word, position), variant) hash) AS tie",
            "exists(users, id -> id != product_id) IS TRUE AS is_established",
        )
    )
    # Words used by other products aren't typos of each other, so keep only one per match key.
    representatives = (
        match_keys.filter("is_established")
        .groupBy("tie")
        .agg(F.min("form").alias("form"))
    )
    components = find_connected_components(
        union_by_name(match_keys.filter("NOT is_established"), representatives),
        "form",
        "tie",
    )
    return names.join(components, "form", "left").withColumn(
        "root", coalesce("root", "form")
    )
