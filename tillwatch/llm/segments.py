"""Split texts into overlapping segments so that identical byte windows go to the same task.

A window's anchor (its minimizer) is the minimum hash of its short substrings, so identical windows
have the same anchor. Consecutive windows usually share an anchor and are shuffled together as one
segment. Every window of every text belongs to exactly one segment. This is minimum substring
partitioning (Li et al., 2013).
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillwatch.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ragged_range,
    run_start_mask,
    slices_by_size,
)
from tillwatch.llm.suffixes import mix_hash_bits, sliding_minimum, substring_hashes

# Longer anchors reduce skew on natural text, but produce shorter segments with more overlap.
ANCHOR_BYTES = 16

_SLICE_BYTES = 1 << 16
_RECORD_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])


@dataclass(frozen=True)
class Segments:
    """Text segments, each with its document id and its byte offset in that document."""

    doc_ids: np.ndarray
    starts: np.ndarray
    texts: pa.Array

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.doc_ids[indices], self.starts[indices], self.texts.take(indices)
        )

    @staticmethod
    def concatenate(parts: Sequence["Segments"]) -> "Segments":
        return Segments(
            np.concatenate([part.doc_ids for part in parts]),
            np.concatenate([part.starts for part in parts]),
            pa.concat_arrays([part.texts for part in parts]),
        )

    def pack(self, run_starts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Split at ``run_starts`` and compress each run into a metadata blob and a text blob."""
        data, offsets = to_bytes_and_offsets(self.texts)
        records = np.rec.fromarrays(
            [self.doc_ids, self.starts, np.diff(offsets)], _RECORD_DTYPE
        )
        bounds = np.append(run_starts, len(records))
        metadata_blobs = _compress_slices(
            records.tobytes(), bounds * _RECORD_DTYPE.itemsize
        )
        return metadata_blobs, _compress_slices(data, offsets[bounds])

    @staticmethod
    def unpack(
        metadata_blobs: Iterable[bytes], text_blobs: Iterable[bytes]
    ) -> "Segments":
        decompress = zstandard.ZstdDecompressor().decompress
        records = np.frombuffer(
            b"".join(map(decompress, metadata_blobs)), _RECORD_DTYPE
        )
        data = np.frombuffer(b"".join(map(decompress, text_blobs)), np.uint8)
        texts = to_binary_array(data, lengths_to_offsets(records["length"]))
        return Segments(records["doc_id"], records["start"].astype(np.int64), texts)


def _compress_slices(data: bytes | np.ndarray, bounds: np.ndarray) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    view = memoryview(data)
    return [
        compress(view[start:stop])
        for start, stop in itertools.pairwise(bounds.tolist())
    ]


@dataclass(frozen=True)
class SegmentBatch:
    """The locations and anchors of segments within a batch of documents."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    positions: np.ndarray

    def segments(self) -> Segments:
        buffer = self.data[ragged_range(self.positions, self.lengths)]
        return Segments(
            self.doc_ids,
            self.starts,
            to_binary_array(buffer, lengths_to_offsets(self.lengths)),
        )


def segment_documents(
    batches: Iterable[pa.RecordBatch], window: int, wave: int = 0, num_waves: int = 1
) -> Iterator[SegmentBatch]:
    """Segment batches of ``doc_id`` and ``text``, processing one small byte range at a time.

    Anchors are hash-partitioned into ``num_waves`` waves. Only segments in ``wave`` are yielded.
    """
    anchor_bytes = min(ANCHOR_BYTES, (window + 1) // 2)
    for batch in batches:
        doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), to_bytes_and_offsets(
            batch["text"]
        )
        # A text's tail holds the positions too close to its end to start a full window.
        tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.union1d(offsets, tail_starts)
        for low, high in _iter_byte_ranges(offsets, len(data) - window + 1):
            hashes = substring_hashes(data[low : high + window], anchor_bytes)
            anchors = sliding_minimum(hashes, window - anchor_bytes + 1)[: high - low]
            is_segment_start = run_start_mask(anchors)
            is_segment_start[bounds[slice(*bounds.searchsorted([low, high]))] - low] = (
                True
            )
            positions = low + np.flatnonzero(is_segment_start)
            lengths = np.diff(positions, append=high) + window - 1
            rows = offsets.searchsorted(positions, "right") - 1
            anchors = mix_hash_bits(anchors[positions - low])
            keep = np.flatnonzero(
                (positions < tail_starts[rows]) & ((anchors >> 32) % num_waves == wave)
            )
            positions, rows = positions[keep], rows[keep]
            starts = positions - offsets[rows]
            yield SegmentBatch(
                anchors[keep], doc_ids[rows], starts, lengths[keep], data, positions
            )


def _iter_byte_ranges(offsets: np.ndarray, end: int) -> Iterator[tuple[int, int]]:
    """Yield byte ranges up to ``end``, splitting equal texts identically and never short ones."""
    for rows in slices_by_size(np.diff(offsets), _SLICE_BYTES):
        stop = min(int(offsets[rows.stop]), end)
        for low in range(offsets[rows.start], stop, _SLICE_BYTES):
            yield low, min(low + _SLICE_BYTES, stop)
