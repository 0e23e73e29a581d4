"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.builders import table
from tests.comparison import assert_same_rows, plan_of
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tillwatch.llm import gray_index, queries
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_hamming_pairs(codes, max_distance):
    pairs = itertools.combinations(codes, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_codes():
    """Generate a dense cluster sharing most bits, long chains of near neighbors, and isolated codes."""
    rng = random.Random(5)
    codes = [rng.getrandbits(64) & 0x0101_0303_0101_0301 for _ in range(250)]
    for _ in range(60):
        codes.append(rng.getrandbits(64))
        for _ in range(rng.randrange(12)):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            codes.append(codes[-1] ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(codes, np.uint64))


@pytest.mark.parametrize(
    "text",
    ["", " \x0b", "One", "É\xa0b C", "a b c a b c a", generate_text(1, 70_000)],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_index_search_matches_brute_force_hamming_search(monkeypatch, distance):
    monkeypatch.setattr(gray_index, "_FRONTIER", 500)
    codes = generate_clustered_codes()
    actual = np.hstack(
        [
            np.stack(batch)
            for batch in gray_index.GrayIndex(codes).search(codes, distance)
        ]
    )
    expected = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= distance)
    assert sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.parametrize("distance, page_size", [(3, 5), (3, 10_000), (4, 40), (0, 40)])
def test_edges_preserve_connected_components_across_pages(spark, distance, page_size):
    codes = generate_clustered_codes().view(np.int64).tolist()
    fingerprints_df = table(spark, "fingerprint", [(code,) for code in codes * 2])
    edges = build_fingerprint_edges(fingerprints_df, distance, page_size).collect()
    pairs = brute_force_hamming_pairs(codes, distance)
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, pairs)
    assert page_size < len(codes) or len(edges) < len(pairs) / 2


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    docs = queries.load_documents(spark, small_dir).collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    components = reference_connected_components(
        fingerprints.values(), brute_force_hamming_pairs(set(fingerprints.values()), 3)
    )
    expected = [
        (
            doc_id,
            f"{code:016x}",
            min(n for n, other in fingerprints.items() if other in components[code]),
        )
        for doc_id, code in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir).collect(), expected)


def test_keeps_one_row_from_large_near_duplicate_group(spark):
    rows = [
        (
            n,
            (
                f"{generate_text('base', 3000)} {n}"
                if n % 3 == 1
                else generate_text(n, 30)
            ),
        )
        for n in range(150)
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [row for row in rows if row[0] % 3 != 1 or row[0] == 1],
    )


def test_texts_are_shuffled_only_once(odd, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # One shuffle for the texts and one for the keys of the retained rows.
    assert (
        len(
            re.findall(r"hashpartitioning\(\S*key#", plan_of(drop_near_duplicates(odd)))
        )
        == 2
    )


def test_edge_case_rows(odd):
    groups = find_near_duplicate_groups(odd).select("doc_id", "component_id").collect()
    singletons = [(doc_id, doc_id) for doc_id in (None, -(2**63), 2**63 - 1)]
    assert_same_rows(
        groups, [*[(1, 1)] * 3, (5, 1), (2, 2), (3, 2), (4, 2), (None, 2), *singletons]
    )
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = [
        row
        for index, row in enumerate(edge_case_rows())
        if index in (0, 2, 3, 7, 9, 10)
    ]
    assert_same_rows((row[:4] for row in deduplicated_df.collect()), expected)


def test_empty_input_returns_no_rows(empty):
    assert drop_near_duplicates(empty).collect() == []
