"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
DOCUMENTS_PER_BATCH = 512
WORDS_PER_CALL = 256

# Most words are Latin-1 letters with optional trailing punctuation. The probe text covers each of
# these characters in every role.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
PUNCTUATION = '!"#$%&()*,.:;?'
PLAIN_WORD_PATTERN = f"^(?P<letters>[{LETTERS}]+)(?P<signs>[{PUNCTUATION}]*)$"
PROBE_TEXT = " ".join(
    [
        *LETTERS,
        *(f"Word{char}" for char in PUNCTUATION),
        LETTERS + PUNCTUATION,
        "one,  two\n\tthree's 45 . ",
    ]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text produces one piece containing only
    ``end_id``. Every row is tokenized, even if its id is null or duplicated; other columns are
    ignored. The ``tokenizers`` JSON file is read on the driver and sent to the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = (
        _encode_by_word
        if _supports_word_encoding(Tokenizer.from_str(tokenizer_json))
        else _encode_by_text
    )

    def tokenize_partition(batches):
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            documents = zip(
                batch["doc_id"].to_pylist(), encode(tokenizer, batch["text"])
            )
            for chunk in batched(documents, DOCUMENTS_PER_BATCH):
                yield _split_into_pieces(chunk, end_id, capacity)
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is compatible with ``_encode_by_word``.

    It must use an end-of-word suffix and be insensitive to whitespace and case.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (suffix and "ByteLevel" in str(tokenizer.pre_tokenizer)):
        return False
    probe = pa.array([PROBE_TEXT])
    return list(_encode_by_word(tokenizer, probe)) == list(
        _encode_by_text(tokenizer, probe)
    )


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in texts:
        ids = tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        yield np.array(ids, "<u4").tobytes()


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Yield the same ids as ``_encode_by_text``, tokenizing each distinct word once per batch.

    This saves work because most words are duplicates. A plain word's letters are lowercased and
    passed directly to the tokenizer's model. Its punctuation, and all other words, go through the
    full tokenizer pipeline.
    """
    words = pc.ascii_split_whitespace(texts)
    words = pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())
    distinct_words = words.values.dictionary
    pa.default_memory_pool().release_unused()

    letters, punctuation = pc.extract_regex(
        distinct_words, PLAIN_WORD_PATTERN
    ).flatten()
    ids_by_word = pc.binary_join_element_wise(
        _encode_distinct(
            pc.utf8_lower(letters), partial(_encode_with_model, tokenizer)
        ).fill_null(b""),
        _encode_distinct(
            pc.coalesce(punctuation, distinct_words),
            lambda values: pa.array(
                list(_encode_by_text(tokenizer, values)), pa.binary()
            ),
        ),
        b"",
    )
    for start in range(0, len(words), DOCUMENTS_PER_BATCH):
        chunk = words.slice(start, DOCUMENTS_PER_BATCH)
        offsets = pc.subtract(chunk.offsets, chunk.offsets[0])
        ids = ids_by_word.take(chunk.flatten().indices)
        yield from pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids), b""
        ).to_pylist()


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _encode_with_model(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    model_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    ((space, _),) = byte_level.pre_tokenize_str(" ")
    word_splitter = pre_tokenizers.CharDelimiterSplit(space)
    model_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([byte_level, word_splitter])
    id_chunks = [np.zeros(0, "<u4")]
    for start in range(0, len(words), WORDS_PER_CALL):
        text = " ".join(
            words.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        )
        id_chunks.append(
            np.array(model_tokenizer.encode_batch_fast([text])[0].ids, "<u4")
        )

    ids = np.concatenate(id_chunks)
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = [
        token_id
        for token, token_id in model_tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]
    offsets = np.append(0, 4 * (np.flatnonzero(np.isin(ids, word_end_ids)) + 1)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_into_pieces(documents: tuple, end_id: int, capacity: int) -> pa.RecordBatch:
    pieces = []
    for doc_id, text_ids in documents:
        ids = text_ids + end_id.to_bytes(4, "little")
        for piece_idx, start in enumerate(range(0, len(ids) // 4, capacity)):
            piece_bytes = ids[4 * start : 4 * (start + capacity)]
            pieces.append(
                (doc_id, piece_idx, start, len(piece_bytes) // 4, piece_bytes)
            )
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = [
        pa.array(values, arrow_type) for values, arrow_type in zip(zip(*pieces), types)
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
