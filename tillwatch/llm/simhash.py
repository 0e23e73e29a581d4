"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are
sorted by Gray rank and split into size-bounded pages, which form the top-level nodes of the index.
Each task builds the tree for one page, queries it with that page or one other, and returns a
spanning forest of the matches rather than all pairs.

A Hamming distance of d requires d + 1 sort orders, each with a different block of bits leading.
Two matching fingerprints agree on at least one block, so the search in that order can prune every
node whose leading block differs without missing a match.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import run_start_mask
from tillwatch.llm.columns import cast_id, text_or_empty, pack_row
from tillwatch.llm.gray_index import (
    UnionFind,
    GrayIndex,
    build_leaf_nodes,
    build_parent_nodes,
)
from tillwatch.llm.joins import salted_lookup
from tillwatch.llm.tasks import Batches, map_batches, map_values
from tillwatch.operators.graph import connected_components
from tillwatch.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PAGE_SIZE = 1 << 18

_SEED = 42
_SLICE_SHINGLES = 65_535

_PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "rotation": pa.int32(),
        "lead": pa.int64(),
        "mask": pa.int64(),
        "pattern": pa.int64(),
        "codes": pa.binary(),
    }
)
_EDGE_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SLICE_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _SLICE_SHINGLES].view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    Groups are the connected components formed by linking fingerprints at most ``max_distance``
    bits apart. Fingerprints cover the full text, and all texts without words share one group.
    ``component_id`` is the group's minimum id, and is null only if all its ids are null.
    ``is_first`` flags the row with that id, breaking ties by lowest text hash, and any exact
    duplicates of that row.
    """
    text = text_or_empty(text_col)
    hash_fn = functools.partial(_compute_fingerprints, shingle_words)
    rows = materialize(
        docs.select(
            cast_id(id_col).alias("doc_id"),
            xxhash64(text).alias("text_hash"),
            map_values(
                docs.sparkSession, text.cast("binary"), hash_fn, pa.int64()
            ).alias("node"),
        )
    )
    components = connected_components(
        build_fingerprint_edges(rows.select("node"), max_distance)
    )
    grouped = salted_lookup(rows, components, "node")
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    representatives = grouped.groupBy("component").agg(F.min(sort_key).alias("first"))
    return salted_lookup(grouped, representatives, "component").select(
        "doc_id",
        "text_hash",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, unchanged."""
    groups = find_near_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    keys_to_keep = groups.where("is_first").select(
        concat_ws(" ", "doc_id", "text_hash").alias("key")
    )
    join_key = concat_ws(" ", cast_id(id_col), xxhash64(text_or_empty(text_col)))
    rows = docs.select(pack_row(docs), join_key.alias("key")).dropDuplicates(["key"])
    return rows.join(keys_to_keep, "key", "semi").select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges with the same connectivity as all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    lead_bits = 64 // (max_distance + 1)
    rotations = [block * lead_bits for block in range(max_distance + 1)]
    sorted_codes = _sort_by_gray_rank(
        fingerprints.toDF("fingerprint").distinct(), rotations
    )
    paginate = functools.partial(_paginate, lead_bits, page_size)
    pages = materialize(map_batches(sorted_codes, paginate, _PAGE_SCHEMA))
    self_pairs = pages.select(
        "rotation", "codes", lit(None).cast("binary").alias("queries")
    )
    pairs = self_pairs.unionByName(_find_candidate_page_pairs(pages, max_distance))
    return map_batches(
        pairs,
        functools.partial(_search_page_pairs, lead_bits, max_distance),
        _EDGE_SCHEMA,
    )


def fingerprint_hex(fingerprint: Column | str) -> Column:
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
    )


def _sort_by_gray_rank(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Return one rotated ``code`` per fingerprint and ``rotation``, sorted by Gray rank."""
    rotated = expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    rows = fingerprints.withColumn("rotation", explode(lit(rotations)))
    rows = rows.select("rotation", rotated.alias("code")).withColumn(
        "rank", col("code")
    )
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn("rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift)))
    # Flip the sign bit so that signed sort order matches the order of the unsigned ranks.
    rows = rows.withColumn("rank", rank.bitwiseXOR(-(1 << 63)))
    order = ["rotation", "rank"]
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("rotation", "code")
    )


def _paginate(lead_bits: int, page_size: int, batches: Batches) -> Batches:
    """Split the sorted codes into pages and record the bits common to all codes in each page.

    A chunk's first and last leading blocks may also occur in other chunks, so their codes go into
    separate pages tagged with that ``lead``. The remaining pages need no cross-page comparison.
    """
    page_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for rotation, codes in _iter_code_chunks(batches, page_size):
        leads = (codes >> (64 - lead_bits)).view(np.int64)
        lead_changes = np.flatnonzero(run_start_mask(leads))[1:]
        bounds = sorted({0, *lead_changes[:1], *lead_changes[-1:], len(codes)})
        for start, stop in itertools.pairwise(bounds):
            page = codes[start:stop]
            lead = leads[start] if start == 0 or stop == len(codes) else None
            mask, pattern = (
                bits.view(np.int64)
                for bits in build_parent_nodes(build_leaf_nodes(page), [0])
            )
            columns = [
                [next(page_ids)],
                [rotation],
                [lead],
                mask,
                pattern,
                [page.tobytes()],
            ]
            yield pa.record_batch(columns, schema=_PAGE_SCHEMA)


def _iter_code_chunks(
    batches: Batches, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield chunks of up to ``chunk_size`` consecutive codes, each from a single rotation."""

    def iter_runs() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            rotations = batch["rotation"].to_numpy()
            codes = batch["code"].to_numpy()
            for rotation in np.unique(rotations):
                yield int(rotation), codes[rotations == rotation].view(np.uint64)

    for rotation, runs in itertools.groupby(iter_runs(), lambda run: run[0]):
        buffer = np.empty(0, np.uint64)
        for _, codes in runs:
            buffer = np.concatenate([buffer, codes])
            while len(buffer) > chunk_size:
                yield rotation, buffer[:chunk_size]
                buffer = buffer[chunk_size:]
        yield rotation, buffer


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair pages with the same rotation and lead whose common bits are within ``max_distance``."""
    pages = pages.where(col("lead").isNotNull())
    left = pages.select("rotation", "lead", "page", "mask", "pattern")
    right = left.toDF("rotation", "lead", "other_page", "other_mask", "other_pattern")
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    queries = pages.select(
        col("page").alias("other_page"), col("codes").alias("queries")
    )
    return (
        left.join(right, ["rotation", "lead"])
        .where((col("page") < col("other_page")) & (min_distance <= max_distance))
        .join(pages.select("page", "codes"), "page")
        .join(queries, "other_page")
        .repartition("page", "other_page")
        .select("rotation", "codes", "queries")
    )


def _search_page_pairs(lead_bits: int, max_distance: int, batches: Batches) -> Batches:
    lead_mask = ((1 << lead_bits) - 1) << (64 - lead_bits)
    for batch in batches:
        for row in batch.to_pylist():
            # A page with no queries is matched against itself.
            codes = np.frombuffer(row["codes"] + (row["queries"] or b""), np.uint64)
            num_indexed = len(row["codes"]) // codes.itemsize
            query_offset = num_indexed if row["queries"] else 0
            index = GrayIndex(codes[:num_indexed])
            union_find = UnionFind(len(codes))
            for query_idx, match_idx in index.search(
                codes[query_offset:], max_distance, lead_mask
            ):
                union_find.join(query_offset + query_idx, match_idx)
            codes = codes >> row["rotation"] | codes << (-row["rotation"] % 64)
            roots = codes[union_find.roots(np.arange(len(codes)))]
            non_root = codes != roots
            yield pa.record_batch(
                [codes[non_root].view(np.int64), roots[non_root].view(np.int64)],
                schema=_EDGE_SCHEMA,
            )
