"""Test extendible hashing against a recursive bucket-splitting reference."""

import pytest
from pyspark.sql.functions import col, octet_length, xxhash64

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents
from tillwatch.llm import queries, sharding
from tillwatch.llm.sharding import (
    assign_shards,
    build_shard_directory,
    read_shards,
    write_shards,
)

ROWS = [(n, "é" * (450 if n % 10 == 0 else n % 7)) for n in range(500)]


def reference_split_shards(rows, max_bytes, shard=1):
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({id_hash for _, id_hash, _ in rows}) == 1
    ):
        return [(doc_id, shard) for doc_id, _, _ in rows]
    bit_index = 64 - shard.bit_length()
    low, high = (
        [row for row in rows if row[1] >> bit_index & 1 == bit] for bit in (0, 1)
    )
    return reference_split_shards(low, max_bytes, 2 * shard) + reference_split_shards(
        high, max_bytes, 2 * shard + 1
    )


@pytest.mark.parametrize("limit", [1000, 9000, 10**6])
def test_only_oversized_buckets_split(spark, limit):
    docs = documents(spark, ROWS)
    directory_df = build_shard_directory(docs, limit)
    hashed_rows = docs.select(
        "doc_id", xxhash64("doc_id"), octet_length("text")
    ).collect()
    assignments_df = assign_shards(docs, directory_df).select("doc_id", "shard")
    assert_same_rows(
        assignments_df.collect(), reference_split_shards(hashed_rows, limit)
    )
    assert all(
        row.n_bytes <= limit and not row.oversized for row in directory_df.collect()
    )


def test_adding_rows_preserves_shards_within_size_limit(spark):
    old_shards, new_shards = (
        {
            row.shard
            for row in build_shard_directory(documents(spark, rows), 4000).collect()
        }
        for rows in (ROWS[:400], ROWS)
    )
    assert old_shards & new_shards and new_shards - old_shards
    assert not any(
        shard >> shift in new_shards for shard in old_shards for shift in range(1, 20)
    )


def test_edge_case_rows_round_trip_and_support_lookup_by_id(spark, odd, tmp_path):
    directory_rows = write_shards(odd, str(tmp_path), 1200).collect()
    written_df = read_shards(spark, str(tmp_path))
    assert_same_rows(written_df.drop("shard").collect(), odd.drop("shard").collect())
    oversized_shards = [row.shard for row in directory_rows if row.oversized]
    oversized_df = written_df.where(col("shard").isin(oversized_shards)).select(
        "doc_id"
    )
    assert set(oversized_df.collect()) == {(1,), (2**63 - 1,)}
    assert sharding.fetch_document(spark, str(tmp_path), 1).count() == 3
    assert sharding.fetch_document(spark, str(tmp_path), 99).count() == 0


def test_empty_input_writes_no_shards(spark, empty, tmp_path):
    assert write_shards(empty, str(tmp_path)).collect() == []
    assert read_shards(spark, str(tmp_path)).columns == [*empty.columns, "shard"]


def test_document_shards_query_byte_counts_match_input(spark, small_dir):
    rows = queries.document_shards(spark, small_dir).collect()
    docs = queries.load_documents(spark, small_dir).collect()
    doc_sizes = {row.doc_id: len(row.text.encode()) for row in docs}
    assert {row.doc_id: row.n_bytes for row in rows} == doc_sizes
    assert sum({row.shard: row.shard_bytes for row in rows}.values()) == sum(
        doc_sizes.values()
    )
