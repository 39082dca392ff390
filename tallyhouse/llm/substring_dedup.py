"""Exact substring deduplication across documents using relative Lempel-Ziv parsing.

Each document is split into blocks of words and serves as a reference for all later documents. An
index selects the candidate blocks to parse against, with no false negatives:

- The *seed* of a window is its minimizer (its smallest n-gram hash), so equal windows have equal
  seeds. Consecutive windows with the same seed form a *segment*, roughly one per 17 words.
- A duplicate segment references only its first occurrence, however many copies exist.
- A first occurrence references every earlier distinct segment with the same seed.
- For a hot seed with many distinct segments, such as at the edges of boilerplate, full-window
  hashes are used as seeds instead. This bounds the segments collected or paired per seed.

Each document is then greedily factorized against its candidate blocks, comparing the actual words.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.frames import (
    identity,
    join_with_prefilter,
    text_bytes,
    pack_row,
    unpack_row_with_results,
    workspace,
)
from tallyhouse.llm.tasks import map_rows, map_values
from tallyhouse.llm.words import (
    common_prefix_length,
    mixed,
    ngram_hashes,
    sliding_reduce,
    word_hashes,
)
from tallyhouse.operators.joins import skew_aware_join, union_by_name
from tallyhouse.sources.scratch import Scratch, keep

BLOCK_WORDS = 64
SPAN_TYPE = "struct<start: int, length: int, source_id: long, source_start: int>"
SEGMENT_SCHEMA = "doc_id long, start array<int>, end array<int>, seed array<long>, content array<long>"
IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = 8
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a smaller ``doc_id``.

    Returns each row with deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``spans``: the removed word ranges (start, length) and their sources (source_id, source_start).
    Passages are matched against the original input, and whitespace outside them is preserved. Null
    text stays null and has no words. Rows that share an id are not compared with each other, and
    rows with a null id are excluded from matching. Other columns pass through. ``crowd`` is the
    maximum number of distinct segments per seed to compare pairwise; it doesn't affect the result.
    """
    texts = docs.select(identity(), text_bytes().alias("text"))
    texts = texts.withColumn("doc_id", col("identity.doc_id")).dropna(subset="doc_id")
    with workspace(docs.sparkSession) as scratch:
        requests = scratch.keep(_build_block_requests(texts, window, crowd, scratch))
        spans = keep(_find_duplicate_spans(texts, requests, window, scratch))

    rows = join_with_prefilter(
        docs.select(identity(), pack_row()), spans, "identity", "left"
    )
    rows = rows.withColumn(
        "spans", coalesce("spans", array().cast(f"array<{SPAN_TYPE}>"))
    )
    input_cols = [text_bytes("row.text"), "spans.start", "spans.length"]
    rows = rows.withColumn(
        "cut",
        map_values(input_cols, _remove_spans, "struct<text: binary, n_words: long>"),
    )
    return unpack_row_with_results(
        rows,
        text=when(col("row.text").isNotNull(), col("cut.text").cast("string")),
        n_words=col("cut.n_words"),
        n_removed=expr(
            "aggregate(spans.length, 0L, (total, length) -> total + length)"
        ),
        spans=col("spans"),
    )


def find_long_matches(
    words: list[bytes], reference: list[bytes], window: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize words against a reference, yielding (start, length, reference start).

    Matches shorter than ``window`` are treated as literals. A greedy factor can hide a long match
    that starts inside it, so each boundary is checked for a match that crosses it. That match is
    reported starting at the boundary, so factors never overlap.
    """
    ref_hashes, ref_starts = np.unique(
        ngram_hashes(word_hashes(reference), window), return_index=True
    )
    if not len(ref_hashes):
        return
    window_hashes = ngram_hashes(word_hashes(words), window)
    ref_indices = np.searchsorted(ref_hashes, window_hashes).clip(
        max=len(ref_hashes) - 1
    )
    starts = np.flatnonzero(ref_hashes[ref_indices] == window_hashes)

    boundary = cursor = 0
    while cursor < len(starts):
        start = int(starts[cursor])
        ref_start = int(ref_starts[ref_indices[start]])
        end = start + common_prefix_length(words, start, reference, ref_start)
        if end - start >= window and end > boundary:
            span_start = max(start, boundary)
            yield span_start, end - span_start, ref_start + span_start - start
            boundary = end
        cursor = max(cursor + 1, np.searchsorted(starts, boundary, "right") - 1)


def _build_block_requests(
    texts: DataFrame, window: int, crowd: int, scratch: Scratch
) -> DataFrame:
    """Return the candidate (``source_id``, ``block``) pairs to parse each ``doc_id`` against."""
    index = scratch.keep(
        _build_segment_index(
            texts.select("doc_id", "text"), partial(_extract_segments, window=window)
        )
    )
    seed_flags = index.groupBy("seed").agg(expr("min(doc_id) < max(doc_id) AS shared"))
    shared = scratch.keep(
        skew_aware_join(index, seed_flags.filter("shared"), "seed", "left_semi")
    )
    scratch.discard(index)

    first_seen = scratch.keep(_first_occurrences(shared))
    variant_counts = (
        first_seen.groupBy("seed")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
    variants = scratch.keep(
        skew_aware_join(first_seen, variant_counts, "seed", "inner")
    )
    cold_segments = variants.filter(col("variants") <= crowd)
    hot_segments = variants.filter(col("variants") > crowd)

    hot_docs = hot_segments.groupBy("source.doc_id").agg(
        collect_list("source").alias("stretches")
    )
    hot_docs = join_with_prefilter(texts, scratch.keep(hot_docs), "doc_id")
    hot_docs = hot_docs.select("doc_id", "text", "stretches.start", "stretches.end")
    windows = scratch.keep(
        _build_segment_index(hot_docs, partial(_extract_windows, window=window))
    )

    references = union_by_name(
        shared.join(first_seen, ["seed", "content"]),
        cold_segments.select("seed", "source.doc_id").join(cold_segments, "seed"),
        skew_aware_join(
            windows, _first_occurrences(windows), ["seed", "content"], "inner"
        ),
    ).filter("source.doc_id < doc_id")
    blocks_expr = (
        f"sequence(source.start div {BLOCK_WORDS}, (source.end - 1) div {BLOCK_WORDS})"
    )
    return references.selectExpr(
        "doc_id", "source.doc_id AS source_id", f"explode({blocks_expr}) AS block"
    ).distinct()


def _build_segment_index(texts: DataFrame, extract) -> DataFrame:
    entries = inline(arrays_zip("start", "end", "seed", "content"))
    return map_rows(texts, extract, SEGMENT_SCHEMA).select("doc_id", entries)


def _first_occurrences(index: DataFrame) -> DataFrame:
    first = F.min(struct("doc_id", "start", "end"))
    return index.groupBy("seed", "content").agg(first.alias("source"))


def _extract_segments(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    ngram_size = max(1, window // 3)
    for doc_id, text in rows:
        words = text.split()
        if len(words) < window:
            continue
        hashes = word_hashes(words)
        seeds = sliding_reduce(
            ngram_hashes(hashes, ngram_size), window - ngram_size + 1, np.minimum
        )
        # Periodic text produces long runs of the same seed; split them to bound segment length.
        positions = np.arange(len(seeds))
        seed_changed = np.concatenate([[True], seeds[1:] != seeds[:-1]])
        run_offsets = positions - np.maximum.accumulate(positions * seed_changed)
        starts = np.flatnonzero(run_offsets % window == 0)
        ends = np.append(starts[1:], len(seeds)) + window - 1
        content_hashes = np.add.reduceat(mixed(ngram_hashes(hashes, window)), starts)
        yield doc_id, starts, ends, seeds[starts].astype(
            np.int64
        ), content_hashes.astype(np.int64)


def _extract_windows(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    """Emit each distinct window in the given segments as a separate segment."""
    for doc_id, text, segment_starts, segment_ends in rows:
        window_hashes = ngram_hashes(word_hashes(text.split()), window).astype(np.int64)
        in_segment = np.zeros(len(window_hashes), bool)
        for start, end in zip(segment_starts, segment_ends):
            in_segment[start : end - window + 1] = True
        seeds, first_indices = np.unique(window_hashes[in_segment], return_index=True)
        starts = np.flatnonzero(in_segment)[first_indices]
        yield doc_id, starts, starts + window, seeds, np.zeros_like(seeds)


def _find_duplicate_spans(
    texts: DataFrame, requests: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Join each document to its requested blocks and find the spans that match them."""
    blocks_by_source, target_ids = scratch.keep_all(
        requests.groupBy("source_id").agg(collect_set("block").alias("blocks")),
        requests.select("doc_id").distinct(),
    )
    sources = join_with_prefilter(
        texts.withColumnRenamed("doc_id", "source_id"), blocks_by_source, "source_id"
    )
    blocks = map_rows(
        sources.select("source_id", "identity.text_hash", "text", "blocks"),
        _extract_blocks,
        "source_id long, text_hash long, block long, words binary",
    )
    sorted_blocks = sort_array(
        collect_list(struct("source_id", "text_hash", "block", "words"))
    )
    references = skew_aware_join(
        requests, blocks.distinct(), ["source_id", "block"], "inner"
    )
    references = references.groupBy("doc_id").agg(sorted_blocks.alias("blocks"))

    targets = join_with_prefilter(texts, target_ids, "doc_id", "left_semi")
    spans = map_values(
        ["text", "blocks"],
        partial(_match_against_blocks, window=window),
        f"array<{SPAN_TYPE}>",
    )
    matches = targets.join(references, "doc_id").select(
        "identity", spans.alias("spans")
    )
    return matches.distinct()


def _extract_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for source_id, text_hash, text, blocks in rows:
        words = text.split()
        for block in blocks.tolist():
            start = block * BLOCK_WORDS
            yield source_id, text_hash, block, b" ".join(
                words[start : start + BLOCK_WORDS]
            )


def _match_against_blocks(rows: Iterator[tuple], window: int) -> Iterator[list[tuple]]:
    for text, blocks in rows:
        reference, offsets, expected_block = [], [], None
        for block in blocks:
            source_key = block["source_id"], block["text_hash"]
            if (source_key, block["block"]) != expected_block:
                # Words are never empty, so this sentinel stops matches spanning unrelated blocks.
                reference.append(b"")
            expected_block = source_key, block["block"] + 1
            offsets.append(len(reference))
            reference += block["words"].split()

        spans = []
        for start, length, ref_start in find_long_matches(
            text.split(), reference, window
        ):
            block_idx = bisect_right(offsets, ref_start) - 1
            source_start = (
                blocks[block_idx]["block"] * BLOCK_WORDS
                + ref_start
                - offsets[block_idx]
            )
            spans.append((start, length, blocks[block_idx]["source_id"], source_start))
        yield spans


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple[bytes, int]]:
    """Remove spans and their trailing whitespace, yielding (text, original word count)."""
    for text, starts, lengths in rows:
        is_space = IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
        retained_ranges = zip(
            [0, *offsets[starts + lengths]], [*offsets[starts], len(text)]
        )
        yield b"".join(text[start:end] for start, end in retained_ranges), len(
            offsets
        ) - 1
