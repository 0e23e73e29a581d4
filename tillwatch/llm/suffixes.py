"""Suffix sorting and substring hashing for a byte buffer of bounded size."""

import numpy as np

from tillwatch.llm.arrays import run_start_mask

_Q = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes have equal pointers if and only if their first ``depth`` bytes match, and pointers
    follow lexicographic order. The data is treated as zero-padded.

    Uses bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast
    suffix array construction", 2007). Suffixes are first bucketed by their leading q bytes. Buckets
    with multiple suffixes are then sorted by the pointers of the suffixes at a later offset, and
    the pointers are updated in place. Each iteration uses the previous one's pointers as sort
    keys, which doubles the sorted depth. Singleton buckets are skipped in later iterations.
    """
    sorted_depth = min(_Q, depth)
    padded = np.concatenate([data, np.zeros(depth + _Q, np.uint8)])
    qgrams = np.ndarray(len(data) + depth, ">u8", padded, strides=1) >> 8 * (
        _Q - sorted_depth
    )
    pointers = np.empty(len(qgrams), np.int32)
    indices = np.arange(len(qgrams), dtype=np.int32)
    suffixes, slots = _refine_buckets(pointers, indices, indices, qgrams)
    while sorted_depth < depth and len(suffixes):
        offset = min(sorted_depth, depth - sorted_depth)
        offset_pointers = pointers.take(suffixes + offset, mode="clip")
        keys = pointers[suffixes].astype(np.int64) << 32 | offset_pointers
        suffixes, slots = _refine_buckets(pointers, suffixes, slots, keys)
        sorted_depth += offset
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes into their suffix array slots and return those that still share a bucket."""
    order = keys.argsort()
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
    is_tied = ~is_bucket_start
    is_tied[:-1] |= ~is_bucket_start[1:]
    return suffixes[is_tied], slots[is_tied]


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each position, zero-padding past the end."""
    span = min(_Q, length)
    padded = np.concatenate([data, np.zeros(length + _Q, np.uint8)])
    qgrams = np.ndarray(len(data) + length, "<u8", padded, strides=1)
    hashes = mix_hash_bits(qgrams << 8 * (_Q - span))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * _MULTIPLIER ^ hashes[step:]
        span += step
    return hashes[: len(data)]


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that both high and low bits are well distributed."""
    hashes = (hashes ^ hashes >> 32) * _MULTIPLIER
    return hashes ^ hashes >> 29


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
