"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

The first pass over the corpus computes term counts for every passage. These give the IDF and the
latent space, which is fitted by a distributed randomised SVD of the TF-IDF vectors of all
benchmark and corpus passages. The second pass scores every document window against the benchmark
passages in that space and verifies candidates word by word. Verbatim copies are also looked up by
hash, so none is missed however many similar passages there are. Document text is never shuffled.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    ragged_range,
    run_start_mask,
    slices_by_size,
)
from tillwatch.llm.characters import word_hashes
from tillwatch.llm.columns import cast_id, named, valid_utf8_text, pack_row
from tillwatch.llm.latent_space import SPARSE_ROW_SCHEMA, right_singular_vectors
from tillwatch.llm.passage_search import (
    PASSAGE_WORDS,
    TERM_BITS,
    TERMS,
    Passage,
    PassageIndex,
    Thresholds,
    split_overlapping_passages,
    to_term_ids,
)
from tillwatch.llm.tasks import Batches, map_batches, map_values
from tillwatch.storage import IterationState, materialize

# Total weight of the corpus passages relative to the benchmark passages.
_BACKGROUND_WEIGHT = 0.5
# Smaller corpora are down-weighted proportionally so that no single passage dominates the space.
_FULL_WEIGHT_PASSAGES = 2000
# If an item has no answer, use this trailing fraction of each passage, as in a completion task.
_ANSWER_SHARE = 0.25
_SLICE_BYTES = 1 << 20

# A passage is packed as one 32-bit entry per distinct term: count in the high bits, ID in the low.
_TERM_COUNTS_SCHEMA = pa.schema({"term_counts": pa.binary()})
_ENTRY_DTYPE = np.dtype("<i4")
_PASSAGE_COUNTS_SCHEMA = pa.schema({"term": pa.int32(), "passages": pa.int64()})


@dataclass(frozen=True)
class SearchConfig:
    """Column names, latent space dimensions and thresholds for a contamination search.

    The latent space has ``rank`` dimensions. Its vocabulary is the benchmark terms plus the
    ``frequent_terms`` most frequent corpus terms, and it is fitted on all benchmark and corpus
    passages. A benchmark larger than ``block_bytes`` is searched sequentially in blocks of about
    that size to limit the broadcast size.
    """

    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"
    answer_col: str | None = None
    thresholds: Thresholds = Thresholds()
    rank: int = 128
    frequent_terms: int = 4096
    block_bytes: int = 8 << 20
    seed: int = DEFAULT_SEED


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``matches`` for each input row.

    A match contains the ``item_id``, the ``first_word`` of the best window, and that window's
    ``cosine``, ``lcs_share`` and ``answer_share``. Ties go to the earliest window.
    Words are case-insensitive alphanumeric runs. Documents and items are never truncated. Items
    are split into passages of up to 64 words with 50% overlap, and one matching passage is enough.
    A long verbatim excerpt matches even without the answer. Null or empty texts never match, nor
    do items shorter than the ``min_words`` threshold. Null and duplicate IDs are preserved, and
    duplicate items count once.
    """
    annotated = _with_matches(docs, cast_id(id_col).alias("doc_id"), benchmark, config)
    return annotated.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = _with_matches(docs, pack_row(docs), benchmark, config)
    return annotated.where(size("matches") == 0).select("row.*")


def count_terms(texts: DataFrame) -> DataFrame:
    """Return one ``term_counts`` row per passage of ``text``. Precomputed counts pass through."""
    if texts.columns == _TERM_COUNTS_SCHEMA.names:
        return texts
    return map_batches(texts.select("text"), _count_terms, _TERM_COUNTS_SCHEMA)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages, from texts or ``count_terms`` output."""
    counts = map_batches(count_terms(texts), _count_passages, _PASSAGE_COUNTS_SCHEMA)
    counts = counts.groupBy("term").agg(F.sum("passages").alias("passages")).toArrow()
    doc_freq = np.zeros(TERMS + 1)
    doc_freq[counts["term"].to_numpy()] = counts["passages"].to_numpy()
    return (1 + np.log((1 + doc_freq[TERMS]) / (1 + doc_freq[:TERMS]))).astype(
        np.float32
    )


def build_index(
    items: pa.Table,
    background: DataFrame,
    idf: np.ndarray,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> PassageIndex | None:
    """Index items (``text``, ``answer``) in a latent space fitted on them and a background corpus.

    Return None if the items contain no words. ``background`` is scanned several times, so pass
    materialized ``count_terms`` output for a large corpus.
    """
    passages = list(_passages(items))
    if not passages:
        return None
    frequent_terms = idf.argsort(kind="stable")[: config.frequent_terms]
    vocabulary = np.union1d(
        to_term_ids(np.concatenate([passage.words for passage in passages])),
        frequent_terms,
    )
    spark = background.sparkSession
    to_tfidf = functools.partial(
        _compute_tfidf, spark.sparkContext.broadcast((vocabulary, idf))
    )
    corpus_counts = count_terms(background)
    corpus_weight = (
        _BACKGROUND_WEIGHT
        * len(passages)
        / max(corpus_counts.count(), _FULL_WEIGHT_PASSAGES)
    )
    benchmark_counts = spark.createDataFrame(
        pa.table(_pack_term_counts([passage.words for passage in passages]))
    )
    benchmark_counts = benchmark_counts.coalesce(1).withColumn("weight", lit(1.0))
    weighted_counts = benchmark_counts.unionByName(
        corpus_counts.withColumn("weight", lit(math.sqrt(corpus_weight)))
    )
    basis = right_singular_vectors(
        weighted_counts, len(vocabulary), config.rank, config.seed, to_tfidf
    )
    return PassageIndex(passages, idf, vocabulary, basis)


def _with_matches(
    docs: DataFrame, kept: Column, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    spark = docs.sparkSession
    df = docs.select(kept, valid_utf8_text(config.text_col).alias("text"))
    items = benchmark.select(
        named(config.item_id_col).alias("item_id"),
        valid_utf8_text(config.item_text_col).alias("text"),
        (valid_utf8_text(config.answer_col) if config.answer_col else lit("")).alias(
            "answer"
        ),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    scratch = IterationState(spark)
    background = scratch.save(count_terms(df))
    idf = compute_idf(background)

    matches_type = _matches_type(to_arrow_type(items.schema["item_id"].dataType))
    df = df.withColumn("matches", F.array().cast(from_arrow_type(matches_type)))
    for block_id in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow()
        block_items = block_items.sort_by(
            [(name, "ascending") for name in items.columns]
        )
        if index := build_index(block_items, background, idf, config):
            broadcast_index = spark.sparkContext.broadcast(
                (index, block_items["item_id"].to_pylist())
            )
            find_matches = functools.partial(
                _find_matches, broadcast_index, config.thresholds, matches_type
            )
            block_matches = map_values(spark, col("text"), find_matches, matches_type)
            df = df.withColumn("matches", concat("matches", block_matches))
            if block_id + 1 < num_blocks:
                df = materialize(df)
                broadcast_index.unpersist()
    scratch.discard()
    return df.withColumn("matches", sort_array("matches"))


def _matches_type(item_id: pa.DataType) -> pa.DataType:
    score_fields = dict.fromkeys(["cosine", "lcs_share", "answer_share"], pa.float64())
    return pa.list_(
        pa.struct({"item_id": item_id, "first_word": pa.int64()} | score_fields)
    )


def _iter_word_hash_slices(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    for row_slice in slices_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES):
        yield [word_hashes(text) for text in texts[row_slice].to_pylist()]


def _pack_term_counts(texts: list[np.ndarray]) -> pa.RecordBatch:
    """Split arrays of word hashes into passages and pack each passage's term counts."""
    lengths = np.array([len(words) for words in texts])
    passage_offsets = lengths_to_offsets(-(-lengths // PASSAGE_WORDS))
    passage_ids = (
        ragged_range(passage_offsets[:-1] * PASSAGE_WORDS, lengths) // PASSAGE_WORDS
    )
    pairs = np.sort(passage_ids << TERM_BITS | to_term_ids(np.concatenate(texts)))
    run_starts = np.flatnonzero(run_start_mask(pairs))
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    entries = (counts << TERM_BITS | pairs & (TERMS - 1)).astype(_ENTRY_DTYPE)
    entry_offsets = pairs.searchsorted(np.arange(passage_offsets[-1] + 1) << TERM_BITS)
    packed = to_binary_array(
        entries.view(np.uint8), entry_offsets * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch([packed.cast(pa.binary())], schema=_TERM_COUNTS_SCHEMA)


def _unpack_term_counts(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack passages into flat arrays of term IDs and counts, plus per-passage offsets."""
    data, offsets = to_bytes_and_offsets(batch["term_counts"])
    entries = data.view(_ENTRY_DTYPE)
    return entries & (TERMS - 1), entries >> TERM_BITS, offsets // _ENTRY_DTYPE.itemsize


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        yield from map(_pack_term_counts, _iter_word_hash_slices(batch["text"]))


def _count_passages(batches: Batches) -> Batches:
    """Count passages per term in a partition, with the total under the sentinel ID ``TERMS``."""
    counts = np.zeros(TERMS + 1, np.int64)
    for batch in batches:
        counts[:TERMS] += np.bincount(_unpack_term_counts(batch)[0], minlength=TERMS)
        counts[TERMS] += len(batch)
    terms = np.flatnonzero(counts)
    yield pa.record_batch(
        [terms.astype(np.int32), counts[terms]], schema=_PASSAGE_COUNTS_SCHEMA
    )


def _passages(items: pa.Table) -> Iterator[Passage]:
    for item_index, item in enumerate(items.to_pylist()):
        answer = word_hashes(item["answer"])
        for words in split_overlapping_passages(word_hashes(item["text"])):
            suffix = words[-math.ceil(_ANSWER_SHARE * len(words)) :]
            yield Passage(item_index, words, answer if len(answer) else suffix)


def _compute_tfidf(shared: Broadcast, batches: Batches) -> Batches:
    """Compute passage TF-IDF vectors with L2 norm ``weight``, then drop out-of-vocabulary terms."""
    vocabulary, idf = shared.value
    term_to_column = np.full(TERMS, -1, np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary))
    for batch in batches:
        terms, counts, offsets = _unpack_term_counts(batch)
        values = counts.astype(np.float32) * idf.take(terms)
        norms = np.sqrt(np.add.reduceat(np.square(values), offsets[:-1]))
        values *= (
            (batch["weight"].to_numpy() / norms)
            .astype(np.float32)
            .repeat(np.diff(offsets))
        )
        col_indices = term_to_column.take(terms)
        in_vocabulary = np.flatnonzero(col_indices >= 0)
        offsets = in_vocabulary.searchsorted(offsets).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array[in_vocabulary])
            for array in (col_indices, values)
        ]
        yield pa.record_batch(list_arrays, schema=SPARSE_ROW_SCHEMA)


def _find_matches(
    shared: Broadcast, limits: Thresholds, kind: pa.DataType, texts: pa.Array
) -> pa.Array:
    index, item_ids = shared.value
    matches_per_doc = [
        [(item_ids[item_index], *rest) for item_index, *rest in matches]
        for hashed_texts in _iter_word_hash_slices(texts)
        for matches in index.search(hashed_texts, limits)
    ]
    return pa.array(matches_per_doc, kind)
