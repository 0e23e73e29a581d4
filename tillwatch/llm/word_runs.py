"""Exact word n-gram matching between texts and indexed passages."""

from collections.abc import Iterator, Sequence

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, ragged_range

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Number of prefix hash bits that index the prefilter, which rejects most positions in one lookup.
_PREFIX_BITS = 22


class NgramIndex:
    """Hash index of all word n-grams in each passage, with n = ``lengths[i]`` for passage i."""

    def __init__(self, passages: Sequence[np.ndarray], lengths: np.ndarray):
        self._shortest = int(lengths.min())
        self._longest = int(lengths.max())
        words, offsets = self._joined(passages)
        counts = (np.diff(offsets) - lengths + 1).clip(0)
        starts = ragged_range(offsets[:-1], counts)
        passage_ids = np.arange(len(passages)).repeat(counts)
        hashes = self._openings(words)[starts]
        sizes = lengths[passage_ids]
        self._opens = np.zeros(1 << _PREFIX_BITS, bool)
        self._opens[hashes >> (64 - _PREFIX_BITS)] = True
        for size in range(self._shortest, self._longest):
            hashes = np.where(
                size < sizes, hashes * _HASH_BASE + words[starts + size], hashes
            )
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._numbers = passage_ids[order]
        self._places = (starts - offsets[passage_ids])[order]

    def find(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset where the passage would start, passage index) per match."""
        words, offsets = self._joined(texts)
        hashes = self._openings(words)
        starts = np.flatnonzero(self._opens[hashes >> (64 - _PREFIX_BITS)])
        hashes, text_ids = hashes[starts], offsets.searchsorted(starts, "right") - 1
        for size in range(self._shortest, self._longest + 1):
            low, high = (
                self._hashes.searchsorted(hashes, side) for side in ("left", "right")
            )
            counts = (high - low) * (starts + size <= offsets[text_ids + 1])
            matches = ragged_range(low, counts)
            passage_starts = (starts - offsets[text_ids]).repeat(counts) - self._places[
                matches
            ]
            columns = (text_ids.repeat(counts), passage_starts, self._numbers[matches])
            yield from zip(*(column.tolist() for column in columns), strict=True)
            hashes = hashes * _HASH_BASE + words[starts + size]

    def _joined(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated words, padded to keep n-grams in bounds, and the text offsets."""
        words = np.concatenate([*texts, np.zeros(self._longest, np.uint64)])
        return words, lengths_to_offsets(np.array([len(text) for text in texts]))

    def _openings(self, words: np.ndarray) -> np.ndarray:
        """Return the prefix hash at each position, i.e. the hash of the shortest n-gram."""
        hashes = np.zeros(len(words) - self._longest, np.uint64)
        for offset in range(self._shortest):
            hashes *= _HASH_BASE
            hashes += words[offset : offset + len(hashes)]
        return hashes
