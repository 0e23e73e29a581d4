"""Executor-side helpers that convert text to arrays of lowercase code points or word hashes."""

import functools
import sys
import unicodedata

import numpy as np

# Unicode general category prefixes that count as word characters.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# Unicode has no letters or digits beyond its first four planes.
_SCRIPTS_END = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15
_SLICE_CHARS = 1 << 16


def fold_characters(text: str, kept: str) -> np.ndarray:
    """Return lowercase code points, with 0 for characters whose category is not in ``kept``."""
    return _build_folding_table(kept).take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )


def word_hashes(text: str) -> np.ndarray:
    """Return a case-insensitive 64-bit hash of each alphanumeric token."""
    code_points = fold_characters(f" {text} ", LETTERS_AND_DIGITS)
    is_word_char = code_points != 0
    word_starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
    hashes = np.empty(len(word_starts), np.uint64)
    start = 0
    while start < len(word_starts):
        stop = int(np.searchsorted(word_starts, word_starts[start] + _SLICE_CHARS))
        char_end = word_starts[stop] if stop < len(word_starts) else len(code_points)
        relative_starts = word_starts[start:stop] - word_starts[start]
        hashes[start:stop] = _polynomial_hashes(
            code_points[word_starts[start] : char_end], relative_starts
        )
        start = stop
    return hashes


def _polynomial_hashes(code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Hash each word. Separators are zero, so each sum can safely extend to the next word."""
    powers, inverse_powers = _hash_base_powers()
    if len(code_points) > len(powers):
        powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
    hashes = (
        np.add.reduceat(code_points * powers[: len(code_points)], word_starts)
        * inverse_powers[word_starts]
    )
    return (hashes ^ (hashes >> 29)) * np.uint64(_HASH_BASE)


@functools.cache
def _hash_base_powers() -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.full(2 * _SLICE_CHARS, base, np.uint64).cumprod() for base in bases)


@functools.cache
def _build_folding_table(kept: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_SCRIPTS_END] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in kept else 0
        for character in map(chr, range(_SCRIPTS_END))
    ]
    return table
