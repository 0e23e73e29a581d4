"""Exact substring deduplication: remove passages that also occur in a document with a smaller id.

The corpus suffix array is built in independent partitions of a few megabytes. Texts are split into
segments so that identical windows are shuffled to the same partition, and each partition sorts its
suffixes to a depth of one window by bucket-pointer refinement. Windows in the same bucket are
byte-identical, so hashes only affect where work runs, never what is removed.

A hot anchor with more text than fits in one partition, such as that of a line found in a third of
all documents, is salted across many partitions. Each forwards only the windows that it could not
remove locally, and a global aggregation over those finds the minimum document id per window.
"""

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    crc32,
    expr,
    shiftright,
    struct,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ragged_range,
    run_start_mask,
    slices_by_size,
)
from tillwatch.llm.columns import select_id_and_text
from tillwatch.llm.joins import salted_lookup
from tillwatch.llm.segments import SegmentBatch, Segments, segment_documents
from tillwatch.llm.suffixes import bucket_pointers, mix_hash_bits, substring_hashes
from tillwatch.llm.tasks import Batches, map_batches, map_groups
from tillwatch.operators.skew import salted_join, get_shuffle_partitions
from tillwatch.operators.stacking import union_by_name
from tillwatch.storage import checkpoint_and_release

MIN_REPEAT_BYTES = 50
PARTITION_BYTES = 4 << 20
NUM_PASSES = 3

# Approximate ratio of segment bytes to input text bytes, since segments overlap.
_EXPANSION_FACTOR = 4
_BUFFER_BYTES = 24 << 20
_SLICE_BYTES = 1 << 16
# Hot anchors are stored in a sparse bitmap of 2**26 bits. Only nonzero words are broadcast, at most
# 16 MB. A false positive just sends an anchor through the slower salted path.
_ANCHOR_PREFIX_BITS = 26

_ANCHOR_SIZE_SCHEMA = pa.schema({"mark": pa.int64(), "n_bytes": pa.int64()})
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"part": pa.int32(), "numbers": pa.binary(), "texts": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end", "crc"], pa.int64())
    | {"window": pa.binary()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_bytes", "n_removed"], pa.int64())
    | {"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()}
)


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning of anchors into ``waves`` passes with ``parts`` partitions each."""

    window: int
    waves: int
    parts: int
    part_bytes: int


def remove_duplicate_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_REPEAT_BYTES,
    part_bytes: int = PARTITION_BYTES,
    n_passes: int = NUM_PASSES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (UTF-8 offsets, end exclusive) and the ``kept`` bytes, which may end mid-character.
    Matches are computed on the original input and never cross document boundaries. Null and short
    texts are left unchanged, and very long ones are searched in full. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.

    Partitions are sorted in ``n_passes`` passes. Each pass rereads the texts and releases its
    shuffle data before the next, so more passes use less disk space.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    binary_docs = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    eligible_docs = binary_docs.where(
        col("doc_id").isNotNull() & (F.length("text") >= min_bytes)
    )
    total_bytes = eligible_docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_partitions = n_tasks * (
        1 + _EXPANSION_FACTOR * total_bytes // (n_passes * n_tasks * part_bytes)
    )
    spans = _find_duplicate_spans(
        eligible_docs, _PartitionLayout(min_bytes, n_passes, n_partitions, part_bytes)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "crc")).alias("runs")
    )
    return map_batches(
        salted_join(binary_docs, spans_by_doc, ["doc_id"]),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(docs: DataFrame, layout: _PartitionLayout) -> DataFrame:
    """Return possibly overlapping byte spans to remove: ``doc_id``, ``start``, ``end``, ``crc``."""
    spark = docs.sparkSession
    hot = spark.sparkContext.broadcast(_find_hot_anchors(docs, layout))
    find_duplicates = functools.partial(_find_partition_duplicates, layout.window)

    def run_pass(wave: int) -> DataFrame:
        blocks = map_batches(
            docs,
            functools.partial(_build_shuffle_blocks, layout, wave, hot),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        shuffled = blocks.repartitionById(get_shuffle_partitions(spark), "part")
        return checkpoint_and_release(
            map_groups(shuffled, "part", find_duplicates, _MATCH_SCHEMA)
        )

    matches = union_by_name(*map(run_pass, range(layout.waves)))
    unresolved = matches.where(col("window").isNotNull())
    first_ids = unresolved.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    global_duplicates = salted_lookup(unresolved, first_ids, "window", "inner").where(
        "doc_id > first_id"
    )
    global_duplicates = global_duplicates.select(
        "doc_id", "start", "end", crc32("window").alias("crc")
    )
    return (
        matches.where(col("window").isNull())
        .drop("window")
        .unionByName(global_duplicates)
    )


def _find_hot_anchors(
    docs: DataFrame, layout: _PartitionLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse bitmap of hot anchors: the sorted indices and values of its nonzero words."""
    anchor_sizes = map_batches(
        docs, functools.partial(_measure_anchor_sizes, layout), _ANCHOR_SIZE_SCHEMA
    )
    hot = anchor_sizes.groupBy("mark").agg(F.sum("n_bytes").alias("n_bytes"))
    hot = hot.where(col("n_bytes") > layout.part_bytes)
    bit = expr("shiftleft(1L, int(mark % 64))")
    bitmap = hot.groupBy(shiftright("mark", 6).alias("number")).agg(
        bit_or(bit).alias("bits")
    )
    bitmap = bitmap.toArrow().sort_by("number")
    return bitmap["number"].to_numpy(), bitmap["bits"].to_numpy()


def _anchor_prefixes(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> (64 - _ANCHOR_PREFIX_BITS)).astype(np.int64)


def _is_in_bitmap(
    prefixes: np.ndarray, numbers: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    if not len(numbers):
        return np.zeros(len(prefixes), bool)
    positions = np.minimum(numbers.searchsorted(prefixes >> 6), len(numbers) - 1)
    return (numbers[positions] == prefixes >> 6) & (
        bits[positions] >> (prefixes & 63) & 1 == 1
    )


def _buffer_segments(
    segment_batches: Iterator[SegmentBatch],
) -> Iterator[list[SegmentBatch]]:
    buffer, size = [], 0
    for batch in segment_batches:
        buffer.append(batch)
        size += batch.lengths.sum()
        if size >= _BUFFER_BYTES:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def _measure_anchor_sizes(layout: _PartitionLayout, batches: Batches) -> Batches:
    """Yield byte counts for the anchors that exceed one partition's share of a buffer.

    Any anchor is therefore undercounted by at most the size of an average partition.
    """
    for buffer in _buffer_segments(segment_documents(batches, layout.window)):
        packed = np.concatenate(
            [_anchor_prefixes(batch.anchors) << 32 | batch.lengths for batch in buffer]
        )
        prefixes, lengths = np.divmod(np.sort(packed), 1 << 32)
        group_starts = np.flatnonzero(run_start_mask(prefixes))
        sizes = np.add.reduceat(lengths, group_starts)
        is_large = sizes > lengths.sum() / (layout.waves * layout.parts)
        yield pa.record_batch(
            [prefixes[group_starts[is_large]], sizes[is_large]],
            schema=_ANCHOR_SIZE_SCHEMA,
        )


def _build_shuffle_blocks(
    layout: _PartitionLayout, wave: int, hot: Broadcast, batches: Batches
) -> Batches:
    """Yield one segment block per buffer and partition. Hot anchors get negative partition ids."""
    for buffer in _buffer_segments(
        segment_documents(batches, layout.window, wave, layout.waves)
    ):
        segments = Segments.concatenate([batch.segments() for batch in buffer])
        anchors = np.concatenate([batch.anchors for batch in buffer])
        partition_ids = (anchors % layout.parts).astype(np.int32)
        hot_indices = np.flatnonzero(
            _is_in_bitmap(_anchor_prefixes(anchors), *hot.value)
        )
        salts = mix_hash_bits(
            (segments.doc_ids[hot_indices] ^ segments.starts[hot_indices] << 40).view(
                np.uint64
            )
        )
        partition_ids[hot_indices] = ~(salts % layout.parts).astype(np.int32)
        order = partition_ids.argsort(kind="stable")
        group_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
        packed = segments.take(order).pack(group_starts)
        yield pa.record_batch(
            [partition_ids[order[group_starts]], *packed], schema=_SHUFFLE_BLOCK_SCHEMA
        )


def _find_partition_duplicates(window: int, parcels: pa.Table) -> pa.Table:
    """Return spans duplicated from a smaller id, plus all unresolved windows if salted."""
    segments = Segments.unpack(
        parcels["numbers"].to_pylist(), parcels["texts"].to_pylist()
    )
    is_salted = parcels["part"][0].as_py() < 0
    if not is_salted:
        segments = segments.take(_find_candidate_segments(segments.texts, window))

    data, offsets = to_bytes_and_offsets(segments.texts)
    counts = np.diff(offsets) - window + 1
    positions = ragged_range(offsets[:-1], counts)
    doc_ids = segments.doc_ids.repeat(counts)
    starts = ragged_range(segments.starts, counts)
    buckets = _window_buckets(segments.texts, window)
    first_ids = np.full(buckets.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_ids, buckets, doc_ids)
    is_duplicate = doc_ids > first_ids[buckets]

    duplicates = np.flatnonzero(is_duplicate)
    run_starts = np.flatnonzero(
        run_start_mask(positions[duplicates] - np.arange(len(duplicates)))
    )
    first_windows = duplicates[run_starts]
    lengths = np.diff(run_starts, append=len(duplicates)) + window - 1
    ranges = zip(positions[first_windows].tolist(), lengths.tolist(), strict=True)
    crcs = [zlib.crc32(data[offset : offset + length]) for offset, length in ranges]
    columns = [
        doc_ids[first_windows],
        starts[first_windows],
        starts[first_windows] + lengths,
        crcs,
        [None] * len(crcs),
    ]
    matches = pa.table(columns, schema=_MATCH_SCHEMA)
    if not is_salted:
        return matches

    unresolved = np.flatnonzero(~is_duplicate)
    sizes = np.full(len(unresolved), window)
    texts = to_binary_array(
        data[ragged_range(positions[unresolved], sizes)], lengths_to_offsets(sizes)
    )
    columns = [
        doc_ids[unresolved],
        starts[unresolved],
        starts[unresolved] + window,
        [None] * len(unresolved),
        texts,
    ]
    return pa.concat_tables([matches, pa.table(columns, schema=_MATCH_SCHEMA)])


def _find_candidate_segments(texts: pa.Array, window: int) -> np.ndarray:
    """Return segment indices to sort, pruning those where every window's first half is unique."""
    data, offsets = to_bytes_and_offsets(texts)
    counts = np.diff(offsets) - window + 1
    index_bits = len(texts).bit_length()
    keys = []
    for chunk in slices_by_size(np.diff(offsets), _SLICE_BYTES):
        start = offsets[chunk.start]
        stop = offsets[chunk.stop]
        hashes = substring_hashes(data[start:stop], (window + 1) // 2)
        hashes = hashes[ragged_range(offsets[chunk] - start, counts[chunk])]
        segment_indices = np.arange(chunk.start, chunk.stop, dtype=np.uint64).repeat(
            counts[chunk]
        )
        keys.append(hashes >> index_bits << index_bits | segment_indices)
    keys = np.concatenate(keys)
    keys.sort()
    ties = np.flatnonzero(keys[1:] ^ keys[:-1] < 1 << index_bits)
    is_candidate = np.zeros(len(texts), bool)
    is_candidate[keys[np.concatenate([ties, ties + 1])] & ((1 << index_bits) - 1)] = (
        True
    )
    return np.flatnonzero(is_candidate)


def _window_buckets(texts: pa.Array, window: int) -> np.ndarray:
    """Return the suffix bucket of each window in each segment, sorting identical segments once."""
    encoded = texts.dictionary_encode()
    data, offsets = to_bytes_and_offsets(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    counts = np.diff(offsets)[indices] - window + 1
    return bucket_pointers(data, window)[ragged_range(offsets[indices], counts)]


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slices_by_size(
            np.diff(to_bytes_and_offsets(batch["text"])[1]), PARTITION_BYTES
        ):
            yield _remove_spans_from_batch(batch[chunk])


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    matches = np.column_stack(
        [field.to_numpy() for field in batch["runs"].flatten().flatten()]
    )
    offsets = lengths_to_offsets(batch["runs"].value_lengths().fill_null(0).to_numpy())
    rows = []
    for text, doc_matches in zip(
        batch["text"].to_pylist(), np.split(matches, offsets[1:-1]), strict=True
    ):
        spans = _merge_spans(text, doc_matches.tolist())
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        kept_text = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        rows.append((len(text), len(text) - len(kept_text), spans, kept_text))
    return pa.record_batch(
        [batch["doc_id"], *zip(*rows, strict=True)], schema=_RESULT_SCHEMA
    )


def _merge_spans(text: bytes, matches: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end, crc in sorted(matches):
        # Use the checksum to skip spans that belong to a different text with the same id.
        if zlib.crc32(text[start:end]) != crc:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
