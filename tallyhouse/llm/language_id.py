"""Compression-based language identification.

Each language has a raw-content zstandard dictionary. A document is assigned the language whose
dictionary gives the smallest compressed size, and is rejected if the runner-up is too close.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from tallyhouse.llm.frames import (
    evaluate_once,
    text_bytes,
    pack_row,
    unpack_row_with_results,
)
from tallyhouse.llm.tasks import map_values

UNDETERMINED = "und"
COMPRESSION_LEVEL = 6
# Compress in fixed-size frames, or a long text would mostly match itself instead of the dictionary.
FRAME_BYTES = 4096
# Language-independent bytes per frame: magic number, frame header and block header.
FRAME_OVERHEAD = 9
LETTER_RE = regex.compile(r"\p{L}")
ASCII_CHARS_TO_STRIP = bytes(
    code for code in range(128) if not (chr(code).isalpha() or chr(code).isspace())
)
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = 512,
    dictionary_bytes: int = 65536,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang``, ordered by descending document count.

    Each dictionary concatenates equal-length passages from at most ``sample_documents`` texts.
    Texts are sampled by hash, so the result is deterministic. Rows with no language or no letters
    are ignored; if no rows remain, the result is empty. Raises ``ValueError`` for more than
    ``max_languages`` labels, which bounds the data collected to the driver and sent to tasks.
    """
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("text").rlike(LETTER_RE.pattern))
    )
    doc_counts = dict(valid_docs.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    if not doc_counts:
        return {}

    # Downsample each language by hash first, so only a few thousand texts need to be ranked.
    count_map = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    downsampled = valid_docs.withColumn("draw", sample_key).filter(
        sample_key * count_map[col("lang")] <= 4 * sample_documents
    )
    sample = _sample_texts(downsampled, sample_documents)
    passages = _extract_passages(sample, dictionary_bytes)
    # Downsampling can drop a language entirely if it consists of duplicates of a few texts.
    if missing_langs := [lang for lang in doc_counts if lang not in passages]:
        fallback_docs = valid_docs.filter(col("lang").isin(missing_langs)).withColumn(
            "draw", sample_key
        )
        passages |= _extract_passages(
            _sample_texts(fallback_docs, sample_documents), dictionary_bytes
        )
    return {
        lang: passages[lang]
        for lang in sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full ``text``.

    The score is the margin: the relative reduction in compressed size over the runner-up, from 0
    to 1. With a single language, the baseline is compression without a dictionary. Ties go to the
    language listed first. Rows with a margin below ``min_margin`` are rejected but keep their
    prediction. If the text is null or has no letters, or there are no dictionaries, the row is
    labelled ``und`` with score 0 and rejected. Other columns pass through.
    """
    classify = partial(_classify, dictionaries=dict(dictionaries))
    prediction = map_values(
        [text_bytes()], classify, "struct<lang: string, margin: double>"
    )
    margin = col("guess.margin")
    return unpack_row_with_results(
        docs.select(pack_row(), evaluate_once(prediction).alias("guess")),
        lang_pred=coalesce("guess.lang", lit(UNDETERMINED)),
        score=coalesce(margin, lit(0.0)),
        rejected=coalesce(margin < min_margin, lit(True)),
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which all languages share."""
    return text.lower().encode().translate(WHITESPACE_TO_SPACE, ASCII_CHARS_TO_STRIP)


def _sample_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        texts.distinct().withColumn("place", rank).filter(col("place") <= sample_size)
    )


def _extract_passages(sample: DataFrame, dictionary_bytes: int) -> dict[str, bytes]:
    def slice_passages(rows):
        for text, rank, num_texts in rows:
            content = _normalize_text(text.decode(errors="replace"))
            length = dictionary_bytes // num_texts
            start = max(0, len(content) - length) * rank // num_texts
            yield content[start : start + length]

    sample = sample.withColumn("texts", count("*").over(Window.partitionBy("lang")))
    passage = map_values([text_bytes(), "place", "texts"], slice_passages, "binary")
    passages: dict[str, bytes] = {}
    for lang, _, content in sorted(sample.select("lang", "place", passage).collect()):
        passages[lang] = passages.get(lang, b"") + content
    return passages


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=0,
    )
    # zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify(rows: Iterator[tuple], dictionaries: dict[str, bytes]) -> Iterator[tuple]:
    languages = list(dictionaries)
    candidate_dicts = [*dictionaries.values(), *([b""] if len(languages) == 1 else [])]
    compressors = [_build_compressor(content) for content in candidate_dicts]
    for (encoded,) in rows:
        text = encoded.decode(errors="replace")
        if not languages or not LETTER_RE.search(text):
            yield None, None
            continue
        content = _normalize_text(text)
        frames = [
            content[offset : offset + FRAME_BYTES]
            for offset in range(0, len(content), FRAME_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(frame)) - FRAME_OVERHEAD for frame in frames)
            for compressor in compressors
        ]
        best_index = min(range(len(languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        yield languages[best_index], max(0.0, 1 - best_size / min(sizes))
