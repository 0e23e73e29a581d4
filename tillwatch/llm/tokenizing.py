"""Executor-side text tokenization using the ``tokenizers`` library."""

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ragged_range,
    slices_by_size,
)

# Flattened token ids and the offsets marking each text's boundaries.
Encoded = tuple[np.ndarray, np.ndarray]

MAX_REMEMBERED_WORDS = 1_500_000

_SLICE_BYTES = 4 << 20
_PLAIN_SLICE_BYTES = 1 << 18
_WORDS_PER_CALL = 200
_TRAILING_MARKS = ".,;:!?#$%&*"
# WordEncoder is used only if it matches the tokenizer's output on these synthetic texts.
_PROBE_TEXTS = [
    "One word, Two  WORDS...\n\tthree!? it's 1.5% (x) Été; a-b\r\n",
    " lead trail ",
    "",
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    path: str, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Encode texts in batches of a few megabytes, without truncation or special tokens.

    Yields the row slice, token ids and offsets of each batch. The tokenizer file must exist at
    ``path`` on every executor.
    """
    encoder = _get_encoder(path)
    for batch in slices_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES):
        yield batch, *encoder.encode(texts[batch])


@functools.cache
def _get_encoder(path: str) -> "PlainEncoder":
    """Load the encoder once per worker process so that later tasks reuse its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain_encoder = PlainEncoder(tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return plain_encoder
    word_encoder = WordEncoder(tokenizer)
    probes = pa.array(_PROBE_TEXTS)
    matches = all(
        map(np.array_equal, word_encoder.encode(probes), plain_encoder.encode(probes))
    )
    return word_encoder if matches else plain_encoder


class PlainEncoder:
    """Encoder that passes every text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Encoded:
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch in slices_by_size(
            pc.binary_length(texts).to_numpy(), _PLAIN_SLICE_BYTES
        ):
            strings = texts[batch].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lengths += map(len, encodings)
            flat_ids = itertools.chain.from_iterable(
                encoding.ids for encoding in encodings
            )
            ids.append(np.fromiter(flat_ids, np.uint32))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


class WordEncoder(PlainEncoder):
    """Encoder that caches tokens per distinct word, producing the same ids several times faster.

    Valid for lowercasing tokenizers with an end-of-word suffix, because their tokens never span
    whitespace or the boundary between an ASCII letter and the punctuation that follows it.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        cache_indices = self._remember(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather_sequences(self._ids, self._offsets, cache_indices)
        ids, offsets = _gather_sequences(ids, offsets[::2], words.indices.to_numpy())
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index. ``words`` must be distinct."""
        if max(len(self._words), self._words.nbytes / 32) > MAX_REMEMBERED_WORDS:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_joined),
            (~is_alpha, super().encode),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids, offsets = encode(words.take(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_joined(self, words: pa.Array) -> Encoded:
        """Encode alphabetic words in space-joined batches, then split at end-of-word tokens."""
        lines = [
            " ".join(batch)
            for batch in itertools.batched(words.to_pylist(), _WORDS_PER_CALL)
        ]
        ids, _ = super().encode(pa.array(lines, pa.string()))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else super().encode(words)
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: "Yes!!" becomes ("yes", "!!"); other patterns become (word, "")."""
    stems = pc.ascii_rtrim(words, _TRAILING_MARKS)
    # Non-ASCII letters such as "İ" may normalize to end in a combining accent, which is
    # tokenized together with the punctuation.
    ends_in_ascii = pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    is_splittable = pc.and_(pc.utf8_is_alpha(stems), ends_in_ascii)
    data, offsets = to_bytes_and_offsets(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    stem_bytes = pc.if_else(
        is_splittable, pc.binary_length(stems), pc.binary_length(words)
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += stem_bytes.to_numpy()
    return to_binary_array(data, part_offsets).cast(pa.string())


def _gather_sequences(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> Encoded:
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[ragged_range(starts, lengths)], lengths_to_offsets(lengths)
