"""Near-duplicate clustering using a multi-index Hamming join on b-bit MinHash signatures.

The Hamming distance between two signatures is the number of MinHash values that differ. If it is
at most r and the signatures are split into m chunks, some chunk differs in at most r // m positions.
Each chunk is therefore indexed once per combination of that many masked positions, so every pair
within the distance is guaranteed to share a key (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Candidate pairs are then verified against their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, posexplode

from tallyhouse.llm.frames import (
    identity,
    join_with_prefilter,
    text_bytes,
    pack_row,
    unpack_row_with_results,
    workspace,
)
from tallyhouse.llm.linkage import find_duplicate_clusters
from tallyhouse.llm.tasks import map_values
from tallyhouse.llm.words import deterministic_random, mixed, ngram_hashes, word_hashes
from tallyhouse.sources.scratch import keep

SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature scheme for MinHash near-duplicate detection.

    With the defaults, a pair exactly at the similarity threshold differs in 24 of 120 values on
    average, and in more than 47 with a probability below one in a million. A lower ``similarity``
    needs a higher ``max_distance``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    chunks: int = 24
    chunk_values: int = 5
    bits: int = 12
    max_distance: int = 47

    def __post_init__(self) -> None:
        if self.chunk_values * self.bits > 63 or self.bits > 16:
            raise ValueError("A chunk must fit in 63 bits, and a value in 16")
        if self.max_distance >= self.chunks * self.chunk_values:
            raise ValueError("The distance must be less than the length of a signature")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        hashes = word_hashes(text.lower().split())
        width = min(self.shingle_words, len(hashes))
        # Add the width, as n-gram hashes can collide across widths: "a a a" would equal "a a a a".
        shingles = np.sort(ngram_hashes(hashes, width) + np.uint64(width))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def summary(self) -> Column:
        """Return a struct of ``n_shingles``, the shingle set ``digest`` and the MinHash ``sketch``."""
        result_type = "struct<n_shingles: long, digest: binary, sketch: array<long>>"
        return map_values([text_bytes()], self._summarize, result_type)

    def keys(self, sketches: DataFrame) -> DataFrame:
        masked_positions = combinations(
            range(self.chunk_values), self.max_distance // self.chunks
        )
        value_mask = (1 << self.bits) - 1
        masks = [
            ~sum(value_mask << self.bits * pos for pos in positions)
            for positions in masked_positions
        ]
        chunks = sketches.select(
            "doc_id", posexplode("sketch").alias("number", "chunk")
        )
        chunk_masks = chunks.withColumn("mask", explode(lit(masks).cast("array<long>")))
        return chunk_masks.selectExpr(
            "doc_id", "xxhash64(number, mask, chunk & mask) AS key"
        )

    def body(self) -> Column:
        return map_values(
            [text_bytes()],
            lambda rows: (self.shingles(*row).tobytes() for row in rows),
            "binary",
        )

    def judge(self, sketches: tuple, bodies: tuple) -> "_SetJudge":
        return _SetJudge(self, sketches, bodies)

    def _summarize(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        # Multiplying by an odd number permutes the 32-bit integers.
        permutations = (
            deterministic_random(self.chunks * self.chunk_values, seed=1).astype(
                np.uint32
            )
            | 1
        )
        place_values = 1 << self.bits * np.arange(self.chunk_values)
        for (text,) in rows:
            shingles = self.shingles(text)
            if not len(shingles):
                yield 0, None, None
                continue
            hashes = mixed(shingles).astype(np.uint32)
            min_hashes = np.uint32(2**32 - 1)
            for start in range(0, len(hashes), SHINGLES_PER_BATCH):
                permuted = (
                    hashes[start : start + SHINGLES_PER_BATCH, None] * permutations
                )
                min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
            values = (
                mixed(min_hashes.astype(np.uint64)) >> np.uint64(64 - self.bits)
            ).astype(np.int64)
            sketch = values.reshape(self.chunks, -1) @ place_values
            yield len(shingles), xxhash.xxh3_128_digest(shingles), sketch


class _SetJudge:
    def __init__(self, method: MinHash, sketches: tuple, bodies: tuple) -> None:
        shifts = method.bits * np.arange(method.chunk_values)
        values = np.array(sketches)[..., None] >> shifts & (1 << method.bits) - 1
        self.signatures = values.reshape(len(sketches), -1).astype(np.uint16)
        self.sets = [np.frombuffer(body, np.uint64) for body in bodies]
        self.max_distance = method.max_distance
        self.shared, self.of = Fraction(str(method.similarity)).as_integer_ratio()

    def screen(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        distances = (self.signatures[other_indices] != self.signatures[index]).sum(
            axis=1
        )
        return other_indices[distances <= self.max_distance]

    def late_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        return iter(())

    def confirm(self, index: int, other_index: int) -> bool:
        left = self.sets[index]
        right = self.sets[other_index]
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.of * overlap >= self.shared * (len(left) + len(right) - overlap)


def find_near_duplicate_clusters(
    docs: DataFrame, method: MinHash = MinHash(), tile_documents: int = 512
) -> DataFrame:
    """Cluster near duplicates; return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Each document is represented by its set of word shingles, with ASCII letters lowercased; a text
    shorter than the shingle width forms a single shingle. Documents match if their Jaccard
    similarity is at least ``method.similarity``. ``component_id`` is the smallest id in the
    connected component, and that document is kept.

    Rows with null text, no words or a null id are never matched and always kept. Rows that share an
    id count as one document, which can match on any of its texts. Other columns are ignored, and
    empty input gives empty output. ``tile_documents`` controls task size and doesn't affect results.
    """
    with workspace(docs.sparkSession) as scratch:
        summaries = docs.select(identity(), method.summary().alias("summary"))
        sketches = scratch.keep(summaries.select("identity", "summary.*"))
        clusters = find_duplicate_clusters(
            docs, sketches, method, scratch, tile_documents
        )
        rows = sketches.select("identity.doc_id", "n_shingles").join(
            clusters, "doc_id", "left"
        )
        component_cols = (
            "coalesce(class_id, doc_id) AS component_id",
            "class_id IS NULL AS kept",
        )
        return keep(rows.selectExpr("doc_id", "n_shingles", *component_cols))


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_clusters`` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_clusters(docs, method).filter("NOT kept").select("doc_id")
    )
    rows = docs.select("doc_id", pack_row())
    return unpack_row_with_results(
        join_with_prefilter(rows, duplicate_ids, "doc_id", "left_anti")
    )
