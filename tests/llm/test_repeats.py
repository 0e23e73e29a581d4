"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, random_letters, edge_case_rows, generate_text
from tillwatch.llm import queries, repeats
from tillwatch.llm.repeats import remove_duplicate_substrings
from tillwatch.llm.suffixes import bucket_pointers


def brute_force_remove_repeats(rows, window_size=50):
    """Yield each row's ID, byte length, removed byte count, removed spans and retained bytes."""
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for offset in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[offset : offset + window_size], doc_id)
    for doc_id, text in encoded_docs:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[offset : offset + window_size]] < doc_id
            ):
                duplicate_mask[offset : offset + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = bytes(itertools.compress(text, ~duplicate_mask))
        yield doc_id, len(text), int(duplicate_mask.sum()), list(
            itertools.batched(boundaries, 2)
        ), retained_bytes


def collect_results(df):
    return [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 30])),
    st.integers(1, 70),
)
def test_bucket_pointers_sort_suffixes_to_given_depth(fragments, depth):
    data = b"".join(fragments)
    prefixes = [
        data[offset : offset + depth].ljust(depth, b"\0") for offset in range(len(data))
    ]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[p] for p in prefixes
    ]


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = queries.load_documents(spark, small_dir).collect()
    expected = [
        (*id_and_counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *id_and_counts, spans, retained_bytes in brute_force_remove_repeats(docs)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir).collect(), expected)


def test_matches_require_min_length_and_different_document(spark):
    a, b, c = (random_letters(seed, 50) for seed in "abc")
    rows = [
        (1, a + a + c[:30]),
        (2, c[30:] + b),
        (3, f"{a[:49]}-{c}"),
        (4, f"{a}{b}+{c}é"),
    ]
    spans = {
        row[0]: row[3]
        for row in collect_results(
            remove_duplicate_substrings(documents(spark, rows, 1))
        )
    }
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 100), (101, 151)]}


@pytest.mark.parametrize(
    "size, part_bytes", [(50, 3000), (7, 500), (50, repeats.PARTITION_BYTES)]
)
def test_frequent_passages_and_single_byte_runs_match_brute_force(
    spark, size, part_bytes
):
    rng = random.Random(1)
    line = generate_text("line", 15)
    fragments = [
        line,
        line,
        "a" * 300,
        "ab" * 80,
        *(generate_text(seed, 12) for seed in range(150)),
    ]
    rows = [
        (n, " ".join(rng.choices(fragments[: 4 if n % 3 else None], k=3)))
        for n in range(120)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=size, part_bytes=part_bytes
    )
    assert_same_rows(collect_results(result_df), brute_force_remove_repeats(rows, size))


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark, monkeypatch):
    bytes_by_partition = Counter()
    original_map_groups = repeats.map_groups

    def record_partition_sizes(batches_df, *args):
        for partition_id, _, compressed_texts in batches_df.collect():
            bytes_by_partition[partition_id] += zstandard.frame_content_size(
                compressed_texts
            )
        return original_map_groups(batches_df, *args)

    monkeypatch.setattr(repeats, "map_groups", record_partition_sizes)
    docs = documents(spark, [(n, random_letters("shared", 50)) for n in range(3000)])
    assert (
        remove_duplicate_substrings(docs, part_bytes=10_000)
        .where("n_removed = 50")
        .count()
        == 2999
    )
    assert (
        bytes_by_partition.total() == 150_000
        and max(bytes_by_partition.values()) < 10_000
    )


def test_edge_case_rows(spark, odd):
    extra_rows = [
        (9, edge_case_rows()[-1][1][60_000:140_000]),
        (5, generate_text("other", 80)),
    ]
    docs = odd.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    assert_same_rows(
        collect_results(remove_duplicate_substrings(docs)),
        brute_force_remove_repeats(edge_case_rows() + extra_rows),
    )


def test_empty_input_returns_no_rows(empty):
    assert remove_duplicate_substrings(empty).collect() == []
