"""Passage search: retrieve candidates by latent cosine similarity or exact n-grams, then verify."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, ragged_range
from tillwatch.llm.word_runs import NgramIndex

# Feature hashing maps words to a fixed number of terms, bounding the weight and vector tables.
TERM_BITS = 18
TERMS = 1 << TERM_BITS
PASSAGE_WORDS = 64

# Stride of the sliding window, in words.
_BLOCK_WORDS = 8
_BLOCKS_PER_STEP = 1024
_PASSAGES_PER_STEP = 2048


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for matching a span of text to a passage.

    A window scoring above ``min_cosine`` is a candidate. It is a copy if the longest common
    subsequence (LCS) covers ``copy_lcs`` of the passage's words, and a paraphrase if the LCS covers
    ``paraphrase_lcs`` and ``min_answer`` of the answer's IDF weight occurs nearby in any order.
    Both also require ``min_weight`` of the passage's IDF weight and an LCS of ``min_words`` words,
    to avoid false positives from stop words and boilerplate.

    A verbatim copy matches regardless of cosine, weight and answer. So does a verbatim excerpt of
    consecutive words that covers ``excerpt_share`` of the passage and at least ``excerpt_words``.
    """

    min_cosine: float = 0.45
    copy_lcs: float = 0.8
    paraphrase_lcs: float = 0.5
    min_answer: float = 0.6
    min_weight: float = 0.5
    min_words: int = 6
    excerpt_share: float = 0.5
    excerpt_words: int = 13

    def run_words(self, passage_length: int) -> int:
        """Return the n-gram length required for a verbatim copy or excerpt of a passage."""
        excerpt_length = max(
            math.ceil(self.excerpt_share * passage_length), self.excerpt_words
        )
        return max(min(excerpt_length, passage_length), self.min_words)


class Passage(NamedTuple):
    """A benchmark item (or a chunk of a long one) and its answer, as word hashes."""

    item: int
    words: np.ndarray
    answer: np.ndarray


class Match(NamedTuple):
    item: int
    first_word: int
    cosine: float
    lcs_share: float
    answer_share: float


def to_term_ids(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - TERM_BITS)).astype(np.int32)


def split_passages(words: np.ndarray) -> list[np.ndarray]:
    """Split into the fewest evenly sized chunks of at most ``PASSAGE_WORDS`` words."""
    return (
        np.array_split(words, math.ceil(len(words) / PASSAGE_WORDS))
        if len(words)
        else []
    )


def split_overlapping_passages(words: np.ndarray) -> list[np.ndarray]:
    """Return the ``split_passages`` chunks plus overlapping chunks between adjacent midpoints."""
    chunks = split_passages(words)
    sizes = np.array([len(chunk) for chunk in chunks], np.int64)
    midpoints = lengths_to_offsets(sizes)[:-1] + sizes // 2
    return chunks + [words[start:stop] for start, stop in itertools.pairwise(midpoints)]


def tf_idf(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a passage's distinct terms and their L2-normalized TF-IDF weights."""
    terms, counts = np.unique(to_term_ids(words), return_counts=True)
    weights = (counts * idf[terms]).astype(np.float32)
    return terms, weights / np.linalg.norm(weights)


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = row = (1 << len(first)) - 1
    for word in second:
        if matched := row & position_masks.get(word, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


class PassageIndex:
    """A latent-space index of passages, used to score every sliding window of every text.

    Each passage is compared with windows just wide enough for one of them to contain it. Cosine
    similarity is computed in the latent space, but a window's norm has a lower bound derived from
    its full TF-IDF norm. Otherwise a single shared word among many out-of-vocabulary words would
    score as a perfect match.
    """

    def __init__(
        self,
        passages: Sequence[Passage],
        idf: np.ndarray,
        terms: np.ndarray,
        basis: np.ndarray,
    ):
        self._passages = passages
        self._runs: dict[Thresholds, NgramIndex] = {}
        # Add a zero-weight padding term. All out-of-vocabulary terms map to a zero vector.
        self._idf = np.append(idf, 0).astype(np.float32)
        self._rows = np.full(TERMS + 1, len(terms), np.int32)
        self._rows[terms] = np.arange(len(terms))
        self._vectors = np.pad(basis * self._idf[terms, None], ((0, 1), (0, 0))).copy(
            order="C"
        )

        sparse_vectors = (tf_idf(passage.words, idf) for passage in passages)
        latent = np.stack(
            [weights @ basis[self._rows[ids]] for ids, weights in sparse_vectors]
        )
        norms = np.linalg.norm(latent, axis=1).clip(1e-12)
        sizes = np.array([len(passage.words) for passage in passages])
        self._widths = -(-(sizes - 1) // _BLOCK_WORDS) + 1
        # Expected ratio of a passage's latent norm to the full TF-IDF norm of its enclosing window.
        self._kept = (norms * np.sqrt(sizes / (self._widths * _BLOCK_WORDS))).astype(
            np.float32
        )
        self._probes = latent / (norms * self._kept)[:, None]

    def search(
        self, texts: Sequence[np.ndarray], thresholds: Thresholds
    ) -> list[list[Match]]:
        """For each text (an array of word hashes), return the best match per item in item order."""
        best = [{} for _ in texts]
        for text_idx, first_word, passage_idx, cosine in self._windows_to_check(
            texts, thresholds
        ):
            item = self._passages[passage_idx].item
            if shares := self.check(
                texts[text_idx], first_word, passage_idx, thresholds
            ):
                match = Match(item, first_word, cosine, *shares)
                best[text_idx][item] = max(
                    match, best[text_idx].get(item, match), key=_match_sort_key
                )
        return [sorted(matches.values()) for matches in best]

    def candidates(
        self, texts: Sequence[np.ndarray], min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield every (text index, window start, passage index, cosine) above ``min_cosine``."""
        pad_blocks = int(self._widths.max()) - 1
        sizes = np.array([len(words) for words in texts])
        # Pad each text with empty blocks so that no window overlaps the next text.
        block_offsets = lengths_to_offsets(-(-sizes // _BLOCK_WORDS) + pad_blocks)
        blocks = np.full(
            (block_offsets[-1] + pad_blocks, _BLOCK_WORDS), TERMS, np.int32
        )
        positions = ragged_range(block_offsets[:-1] * _BLOCK_WORDS, sizes)
        blocks.ravel()[positions] = to_term_ids(np.concatenate(texts))
        for batch_start in range(0, block_offsets[-1], _BLOCKS_PER_STEP):
            batch = blocks[batch_start : batch_start + _BLOCKS_PER_STEP + pad_blocks]
            for windows, passage_indices, cosines in self._similar_windows(
                batch, pad_blocks, min_cosine
            ):
                text_indices = (
                    block_offsets.searchsorted(batch_start + windows, "right") - 1
                )
                word_offsets = (
                    batch_start + windows - block_offsets[text_indices]
                ) * _BLOCK_WORDS
                in_bounds = word_offsets < sizes[text_indices]
                columns = (
                    array[in_bounds].tolist()
                    for array in (text_indices, word_offsets, passage_indices, cosines)
                )
                yield from zip(*columns, strict=True)

    def check(
        self,
        words: np.ndarray,
        first_word: int,
        passage_idx: int,
        thresholds: Thresholds,
    ) -> tuple[float, float] | None:
        """Return the LCS and answer coverage around a candidate window, or None if not a match."""
        _, passage, answer = self._passages[passage_idx]
        start = max(first_word - len(passage) // 2, 0)
        stop = first_word + self._widths[passage_idx] * _BLOCK_WORDS + len(passage) // 2
        passage_words = passage.tolist()
        context_words = words[start:stop].tolist()
        ngram_length = thresholds.run_words(len(passage))
        min_lcs_share = min(thresholds.paraphrase_lcs, thresholds.copy_lcs)
        # The unordered word overlap is an upper bound on the LCS length.
        overlap = sum(map(set(context_words).__contains__, passage_words))
        if overlap < ngram_length and overlap / len(passage) < min_lcs_share:
            return None
        lcs_length = longest_common_subsequence(passage_words, context_words)
        lcs_share = lcs_length / len(passage)
        is_verbatim = lcs_length >= ngram_length and _contains_ngram(
            words[start:stop], passage, ngram_length
        )
        if not is_verbatim:
            if lcs_length < thresholds.min_words or lcs_share < min_lcs_share:
                return None
            if self._share_found(passage, context_words) < thresholds.min_weight:
                return None
        answer_share = self._share_found(
            answer, words[start : stop + 2 * len(answer)].tolist()
        )
        is_match = (
            is_verbatim
            or lcs_share >= thresholds.copy_lcs
            or answer_share >= thresholds.min_answer
        )
        return (lcs_share, answer_share) if is_match else None

    def _windows_to_check(
        self, texts: Sequence[np.ndarray], thresholds: Thresholds
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield the ``candidates``, then any exact n-gram matches that the latent search missed."""
        if thresholds not in self._runs:
            passages = [passage.words for passage in self._passages]
            ngram_lengths = np.array(
                [thresholds.run_words(len(words)) for words in passages]
            )
            self._runs[thresholds] = NgramIndex(passages, ngram_lengths)
        exact_matches = {
            (text_idx, max(start - start % _BLOCK_WORDS, 0), passage_idx)
            for text_idx, start, passage_idx in self._runs[thresholds].find(texts)
        }
        for candidate in self.candidates(texts, thresholds.min_cosine):
            exact_matches.discard(candidate[:3])
            yield candidate
        for text_idx, first_word, passage_idx in sorted(exact_matches):
            yield text_idx, first_word, passage_idx, self._cosine(
                texts[text_idx], first_word, passage_idx
            )

    def _cosine(self, words: np.ndarray, first_word: int, passage_idx: int) -> float:
        terms = to_term_ids(
            words[first_word : first_word + self._widths[passage_idx] * _BLOCK_WORDS]
        )
        vector = self._vectors[self._rows[terms]].sum(axis=0)
        norm = max(
            np.linalg.norm(vector) / self._kept[passage_idx],
            np.linalg.norm(self._idf[terms]),
        )
        return float(np.clip(self._probes[passage_idx] @ vector / norm, -1, 1))

    def _share_found(self, query_words: np.ndarray, context_words: list[int]) -> float:
        weights = self._idf[to_term_ids(query_words)]
        context_set = set(context_words)
        return float(
            weights[[word in context_set for word in query_words.tolist()]].sum()
            / weights.sum()
        )

    def _similar_windows(
        self, blocks: np.ndarray, pad_blocks: int, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Widen each window one block at a time, scoring it against the passages of that width."""
        n_windows = len(blocks) - pad_blocks
        row_indices = self._rows[blocks.T]
        block_vectors = self._vectors.take(row_indices[0], axis=0)
        for column in row_indices[1:]:
            block_vectors += self._vectors.take(column, axis=0)
        block_sq_norms = np.square(self._idf[blocks.T]).sum(axis=0)
        vectors = np.zeros_like(block_vectors[:n_windows])
        sq_norms = np.zeros(n_windows, np.float32)
        for offset in range(pad_blocks + 1):
            vectors += block_vectors[offset : offset + n_windows]
            sq_norms += block_sq_norms[offset : offset + n_windows]
            passage_indices = np.flatnonzero(self._widths == offset + 1)
            for start in range(0, len(passage_indices), _PASSAGES_PER_STEP):
                batch = passage_indices[start : start + _PASSAGES_PER_STEP]
                scores = self._probes[batch] @ vectors.T
                norms = np.sqrt(sq_norms)
                hits, windows = np.divmod(
                    np.flatnonzero(scores > min_cosine * norms), n_windows
                )
                latent_norms = (
                    np.linalg.norm(vectors[windows], axis=1) / self._kept[batch[hits]]
                )
                cosines = scores[hits, windows] / np.maximum(
                    latent_norms, norms[windows]
                )
                is_similar = cosines > min_cosine
                if is_similar.any():
                    yield windows[is_similar], batch[hits[is_similar]], cosines[
                        is_similar
                    ].clip(max=1)


def _contains_ngram(words: np.ndarray, passage: np.ndarray, length: int) -> bool:
    text = words.tobytes()
    starts = range(len(passage) - length + 1)
    return any(passage[start : start + length].tobytes() in text for start in starts)


def _match_sort_key(match: Match) -> tuple[float, ...]:
    return (
        match.lcs_share,
        match.answer_share,
        round(match.cosine, 3),
        -match.first_word,
    )
