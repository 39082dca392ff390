"""Hashing and comparing sequences of words inside a task."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    product = values * GOLDEN_RATIO_64
    product ^= product >> np.uint64(29)
    return product


def deterministic_random(count: int, seed: int) -> np.ndarray:
    """Random 64-bit numbers that are the same on every machine and in every numpy version."""
    return mixed(
        mixed(mixed(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)))
    )


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every ``width`` consecutive values, by doubling; the last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words, from the hashes of the words."""
    return sliding_reduce(hashes, width, lambda left, right: mixed(left) + right)


def common_prefix_length(
    one: Sequence, start: int, other: Sequence, other_start: int
) -> int:
    """How many items agree from two positions on, found by comparing ever longer slices."""
    limit = min(len(one) - start, len(other) - other_start)
    length, step = 0, 1
    while step and length < limit:
        step = min(step, limit - length)
        here, there = start + length, other_start + length
        if one[here : here + step] == other[there : there + step]:
            length, step = length + step, step * 4
        else:
            step //= 2
    return length
