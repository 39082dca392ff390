"""Near-duplicate line removal using an exact set-similarity join.

When the words of every line are sorted in one global order, rarest first, two similar lines must
share a prefix token. Only those lines are compared, and only if they also pass the length and
positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
The join key includes a length band, so lines of very different lengths are never compared. A parity
bitmap per set gives a lower bound on the symmetric difference, which prunes most remaining
candidates before any word sets are shuffled.

A line needs only one earlier match, so every comparison is a semi join: it stops at the first match
and never emits pairs. The implementation uses only Spark built-in functions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import (
    broadcast_if_small,
    identity,
    join_with_prefilter,
    pack_row,
    unpack_row_with_results,
    workspace,
)
from tallyhouse.operators.joins import skew_aware_join, union_by_name
from tallyhouse.sources.scratch import Scratch, keep

# Sample one in this many lines to detect hot keys: prefix tokens too frequent for a single task.
HOT_KEY_SAMPLE_SIZE = 32
# Word frequencies use about one hashed counter per 32 lines, capped at about four million counters.
LINE_BITS_PER_COUNTER = 5
MAX_COUNTER_BITS = 22
# Lines with at least this many words get 128 parity bits instead of 64, which costs a second pass.
LONG_LINE_THRESHOLD = 64
# Word delimiters within a line, other than a space.
OTHER_WHITESPACE = "\t\v\f\r"
# Parquet would spend longer attempting to dictionary-encode hashes than writing them.
PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, block_lines: int = 2048
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``similarity``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Matching runs against
    the input, so a removed line can still cause later ones to be removed. Returns each row with its
    deduplicated ``text``, ``n_lines`` (original count) and ``n_removed``; other columns pass through.

    Blank lines are retained. Null text stays null and has zero lines. Rows with a null id are left
    unchanged and excluded from matching. Rows with the same id and text count as one and get the
    same result; different texts with the same id are ordered by hash. Empty input gives empty output.

    Lines that share a prefix token are compared in blocks of about ``block_lines``, which only
    affects performance.
    """
    threshold = Fraction(str(similarity))
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    texts = docs.dropna(subset="doc_id").select(identity(), "text")

    with workspace(docs.sparkSession) as scratch:
        hashed_lines = scratch.keep(_distinct_lines(texts), **PLAIN_ENCODING_OPTIONS)
        num_counters = max(1, hashed_lines.count() >> LINE_BITS_PER_COUNTER)
        counter_bits = min(num_counters.bit_length(), MAX_COUNTER_BITS)
        rarity = scratch.keep(_build_rarity_table(hashed_lines, counter_bits))
        sketches = scratch.keep(
            _build_sketches(hashed_lines, rarity, counter_bits, threshold),
            **PLAIN_ENCODING_OPTIONS,
        )
        scratch.discard(hashed_lines)
        candidates = scratch.keep(
            _find_candidates(sketches, threshold, block_lines, scratch)
        )
        lines = _with_words(
            _group_candidates(candidates, sketches, block_lines, scratch),
            texts,
            scratch,
        )
        duplicates = _find_duplicate_lines(
            scratch.keep(lines, **PLAIN_ENCODING_OPTIONS), threshold, scratch
        )
        retained_lines = keep(_get_retained_lines(sketches, duplicates))

    rows = docs.select(identity(), pack_row()).join(retained_lines, "identity", "left")
    # Bind the split text to a lambda variable so it is evaluated once rather than once per line.
    dedup_sql = r"""transform(array(split(row.text, '\n')), lines -> if(
        row.doc_id IS NULL OR lines IS NULL,
        struct(row.text AS text, nvl2(lines, size(lines), 0) AS n_lines, 0 AS n_removed),
        struct(concat_ws('\n', transform(kept, n -> lines[n])) AS text, size(lines) AS n_lines,
               size(lines) - nvl2(kept, size(kept), 0) AS n_removed)))"""
    rows = rows.select("row", inline(expr(dedup_sql)))
    count_cols = {name: col(name).cast("long") for name in ("n_lines", "n_removed")}
    return unpack_row_with_results(rows, text=col("text"), **count_cols)


def _word_set_sql(line: str) -> str:
    """Return SQL for the 64-bit hashes of a line's distinct words."""
    # Splitting on a single character avoids the regex engine.
    has_other_whitespace = " OR ".join(
        f"contains({line}, chr({ord(char)}))" for char in OTHER_WHITESPACE
    )
    words = rf"if({has_other_whitespace}, split({line}, r'\s'), split({line}, ' '))"
    return (
        f"array_except(transform({words}, word -> xxhash64(word)), array(xxhash64('')))"
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Deduplicate lines by word list, returning the first ``place`` and a 32-bit hash per word.

    Colliding hashes stay as separate entries, so the filters never underestimate an overlap.
    """
    lines = texts.select(
        "identity", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Spark interprets expressions nested in a transform. A separate projection allows codegen.
    word_sets = lines.selectExpr(
        "struct(identity, line_no) AS place", f"{_word_set_sql('line')} AS words"
    )
    # Key blank lines by their location so they are never treated as duplicates.
    hashed_lines = word_sets.selectExpr(
        "place",
        "xxhash64(words) AS digest",
        "if(size(words) = 0, place, NULL) AS blank",
        "transform(words, word -> hash(word)) AS hashes",
    )
    first_occurrences = hashed_lines.groupBy("digest", "blank", "hashes").agg(
        F.min("place").alias("place")
    )
    return first_occurrences.select("place", "hashes")


def _build_rarity_table(hashed_lines: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single row with an array of XOR masks, one per counter, that order hashes by rarity.

    A hash's leading bits index its counter, and XOR with the mask replaces them with the counter's
    frequency rank. The mapping is one-to-one, so the result is both a token id and a sort key.

    All words are counted. Counter collisions only make the ranking slightly less effective, since
    the join is exact under any order. The array's size is bounded, so it fits in every task.
    """
    words = hashed_lines.select(explode("hashes").alias("hash"))
    counts = words.groupBy(
        shiftrightunsigned("hash", 32 - counter_bits).alias("id")
    ).count()
    size = 2**counter_bits
    counters = hashed_lines.sparkSession.range(size, numPartitions=1)
    by_count = (
        f"sort_array(collect_list(shiftleft(nvl(count, 0), {counter_bits}) | id))"
    )
    by_id = f"sort_array(transform({by_count}, (entry, n) -> pmod(entry, {size}) * {size} + n))"
    # Flip the sign bit so the lower half of the ranks maps to negative integers and sorts first.
    mask = f"int((entry div {size}) ^ (entry % {size}) ^ {size // 2})"
    rarity = expr(
        f"transform({by_id}, entry -> shiftleft({mask}, {32 - counter_bits})) rarity"
    )
    return counters.join(counts, "id", "left").agg(rarity)


def _build_sketches(
    hashed_lines: DataFrame, rarity: DataFrame, counter_bits: int, threshold: Fraction
) -> DataFrame:
    """Compute each line's set ``size``, parity bitmap, ``prefix`` and unique ``serial`` id."""
    mask = f"rarity[shiftrightunsigned(hash, {32 - counter_bits})]"
    # Without nvl the elements would be nullable, and Spark would sort them as boxed objects.
    ranked_tokens = f"transform(hashes, hash -> nvl({mask} ^ hash, 0))"
    min_overlap = (
        f"(size(hashes) * {threshold.numerator}L - 1) div {threshold.denominator} + 1"
    )
    prefix = f"slice(sort_array({ranked_tokens}), 1, int(size(hashes) - ({min_overlap}) + 1))"
    parity_template = (
        "aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft({}, hash))"
    )
    half_parity = parity_template.format("if(hash < 0, 1L, 0L)")
    sketches = hashed_lines.withColumn("rarity", rarity.scalar()).selectExpr(
        "place",
        "size(hashes) AS size",
        f"{parity_template.format('1L')} AS all_bits",
        f"if(size(hashes) < {LONG_LINE_THRESHOLD}, 0L, {half_parity}) AS half_bits",
        f"{prefix} AS prefix",
    )
    return sketches.withColumn("serial", monotonically_increasing_id())


def _meets_similarity_sql(overlap: str, threshold: Fraction) -> str:
    """Return SQL testing whether sets ``a`` and ``b`` with this overlap meet the Jaccard threshold."""
    num, denom = threshold.as_integer_ratio()
    return f"({overlap}) * {num + denom}L >= (a.size + b.size) * {num}L"


def _candidate_filter_sql(threshold: Fraction) -> str:
    """Return a SQL predicate combining the parity filter and the length filter.

    The folded 64-bit bitmap is checked first, because that single popcount prunes most pairs.
    """
    num, denom = threshold.as_integer_ratio()
    folded_distance = "bit_count(a.all_bits ^ b.all_bits)"
    folded_filter = (
        f"{folded_distance} * {denom + num}L <= (a.size + b.size) * {denom - num}L"
    )
    half_xor = "a.half_bits ^ b.half_bits"
    full_distance = (
        f"bit_count({half_xor}) + bit_count({half_xor} ^ a.all_bits ^ b.all_bits)"
    )
    full_filter = _meets_similarity_sql(
        f"shiftright(a.size + b.size - ({full_distance}), 1)", threshold
    )
    long_line_filter = (
        f"(least(a.size, b.size) < {LONG_LINE_THRESHOLD} OR {full_filter})"
    )
    return f"{folded_filter} AND {_meets_similarity_sql('least(a.size, b.size)', threshold)} AND {long_line_filter}"


def _build_prefix_index(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of lines by join ``key``: a prefix token and a length band.

    Set sizes double from one band to the next. Two lines are joined in the shorter line's band, so
    each line is indexed in its own band and in every lower band that could hold a match. In each
    band, the prefix is truncated to the length required for the shortest possible match.
    """
    num, denom = threshold.as_integer_ratio()
    min_match_size = f"((size * {num}L - 1) div {denom} + 1)"
    # Without nvl the join would null-check these columns for every pair.
    sketch_cols = [
        f"nvl({name}, 0) AS {name}"
        for name in ("serial", "size", "all_bits", "half_bits")
    ]
    bands = (
        f"explode(sequence(length(bin({min_match_size})), length(bin(size)))) AS band"
    )
    banded = sketches.selectExpr(*sketch_cols, "prefix").selectExpr("*", bands)
    combined_size = f"size + greatest({min_match_size}, shiftleft(1L, band - 1))"
    tokens = f"slice(prefix, 1, int(size - (({combined_size}) * {num}L - 1) div {num + denom}))"
    return banded.selectExpr(
        "*", f"posexplode({tokens}) AS (position, token)"
    ).selectExpr(
        f"shiftleft(bigint(band), 32) | (nvl(token, 0) & {2**32 - 1}) AS key",
        "serial",
        "size",
        "size - position AS rest",
        "all_bits",
        "half_bits",
    )


def _find_candidates(
    sketches: DataFrame, threshold: Fraction, block_lines: int, scratch: Scratch
) -> DataFrame:
    """Return each ``serial`` and ``key`` on which a line may match another line.

    Hot keys would skew this join and overload a single task, so they bypass the filters and their
    lines are compared in blocks later.
    """
    sampled = _build_prefix_index(
        sketches.filter(pmod(F.hash("serial"), lit(HOT_KEY_SAMPLE_SIZE)) == 0),
        threshold,
    )
    hot_keys = (
        sampled.groupBy("key")
        .count()
        .filter(col("count") * HOT_KEY_SAMPLE_SIZE > block_lines)
    )
    hot_keys = broadcast_if_small(scratch.keep(hot_keys.select("key")))

    entries = _build_prefix_index(sketches, threshold)
    cold_entries = entries.join(hot_keys, "key", "left_anti")
    positional_filter = _meets_similarity_sql("least(a.rest, b.rest)", threshold)
    join_condition = f"a.key = b.key AND {_candidate_filter_sql(threshold)} AND {positional_filter} AND a.serial != b.serial"
    candidates = cold_entries.alias("a").join(
        cold_entries.alias("b"), expr(join_condition), "left_semi"
    )
    return union_by_name(candidates, entries.join(hot_keys, "key", "left_semi")).select(
        "serial", "key"
    )


def _group_candidates(
    candidates: DataFrame, sketches: DataFrame, block_lines: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate line's sketch with its ``groups`` and their numbers of ``blocks``.

    Keys with the same minimum ``serial`` form one group. A line's words are then shuffled once per
    group, regardless of how many prefix tokens it shares with other candidates.
    """
    leaders = candidates.groupBy("key").agg(F.min("serial").alias("leader"))
    members = skew_aware_join(candidates, leaders, "key", "inner").select(
        "serial", "leader"
    )
    members = scratch.keep(members.distinct())
    block_counts = members.groupBy("leader").agg(
        ceil(count("*") / block_lines).alias("blocks")
    )
    groups = collect_list(struct("leader", "blocks")).alias("groups")
    lines = (
        skew_aware_join(members, block_counts, "leader", "inner")
        .groupBy("serial")
        .agg(groups)
    )
    return scratch.keep(
        lines.join(sketches.drop("prefix"), "serial"), **PLAIN_ENCODING_OPTIONS
    )


def _with_words(lines: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a ``words`` column to the given lines by re-reading their source texts."""
    line_refs = collect_list(struct("place.line_no", "serial")).alias("wanted")
    line_refs = scratch.keep(
        lines.groupBy("place.identity").agg(line_refs), **PLAIN_ENCODING_OPTIONS
    )
    extract_lines_sql = r"""inline(transform(array(split(text, '\n')), lines -> transform(
        wanted, one -> struct(one.serial AS serial, lines[one.line_no] AS line)))[0])"""
    words = join_with_prefilter(texts, line_refs, "identity").selectExpr(
        extract_lines_sql
    )
    words = words.selectExpr("serial", f"{_word_set_sql('line')} AS words")
    return lines.join(words.dropDuplicates(["serial"]), "serial").drop("serial")


def _find_duplicate_lines(
    lines: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the ``place`` of every line that matches an earlier line in one of its groups.

    Nearly every line in a large cluster has a match within its own block. Only unmatched lines are
    compared against the other blocks of their group.
    """
    members = lines.select("*", inline("groups"))
    members = members.withColumn("block", pmod(xxhash64("place"), "blocks"))
    is_similar = _meets_similarity_sql(
        "size(array_intersect(a.words, b.words))", threshold
    )
    join_condition = expr(
        f"""a.leader = b.leader AND a.block = b.block AND {_candidate_filter_sql(threshold)}
            AND b.place < a.place AND {is_similar}"""
    )

    # Both sides need the same columns, so the self-join on members reuses a single shuffle.
    def find_matches(probe_lines: DataFrame, reference_lines: DataFrame) -> DataFrame:
        matches = probe_lines.alias("a").join(
            reference_lines.alias("b"), join_condition, "left_semi"
        )
        return scratch.keep(matches.select("place"), **PLAIN_ENCODING_OPTIONS)

    intra_block_matches = find_matches(members, members)
    multi_block_members = members.filter("blocks > 1")
    unmatched = multi_block_members.join(intra_block_matches, "place", "left_anti")
    other_blocks = expr("explode(array_remove(sequence(0L, blocks - 1), block))")
    return union_by_name(
        intra_block_matches,
        find_matches(unmatched.withColumn("block", other_blocks), multi_block_members),
    )


def _get_retained_lines(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the line numbers per ``identity`` that are first occurrences with no earlier match."""
    tagged_lines = union_by_name(
        sketches.selectExpr("place.identity.*", "place.line_no AS first"),
        duplicates.selectExpr("place.identity.*", "place.line_no AS matched"),
    )
    # Spark sorts by primitive numeric columns faster than by a struct of them.
    key_cols = sketches.select("place.identity.*").columns
    retained_lines = expr(
        "sort_array(array_except(collect_list(first), collect_list(matched))) AS kept"
    )
    # A document's lines are spread across all partitions, so map-side aggregation would not help.
    retained_by_doc = (
        tagged_lines.repartition(*key_cols).groupBy(*key_cols).agg(retained_lines)
    )
    return retained_by_doc.select(struct(*key_cols).alias("identity"), "kept")
