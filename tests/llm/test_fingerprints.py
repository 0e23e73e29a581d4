"""Test diffs decoded from fingerprints against exact paragraph set differences."""

import random

import xxhash
from pyspark.sql.functions import col, concat, lit

from tests.builders import table
from tests.llm.corpus import likeness, split_paragraphs, generate_text
from tillwatch.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_versions,
    deserialize_sketch,
    subtract_and_peel,
)


def paragraph_digests(text):
    digests = (
        xxhash.xxh64_digest(paragraph.encode(), 42)
        for paragraph in split_paragraphs(text)
    )
    return {int.from_bytes(digest, signed=True) for digest in digests}


def assert_exact_difference(row, old_col, new_col):
    old = paragraph_digests(row[old_col])
    new = paragraph_digests(row[new_col])
    diff = row[f"{new_col}_difference"]
    assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
    assert diff.likeness == likeness(row[old_col], row[new_col])
    assert (row[f"{old_col}_fingerprint"] == row[f"{new_col}_fingerprint"]) == (
        old == new
    )


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_all_differences_by_widening_sketches(spark):
    rng = random.Random(0)
    sizes = [rng.randrange(60) for _ in range(300)] + [3_000]
    pairs = [
        [make_paragraphs(rng.sample(range(2 * n), n)) for _ in range(2)] for n in sizes
    ]
    pairs += [["a\nb\na", " b\r\n\na "], [None, ""], ["a", None]]
    rows = compare_versions(
        table(spark, "before after", pairs), "before", "after"
    ).collect()
    for row in rows:
        assert_exact_difference(row, "before", "after")
        assert len(row.before_fingerprint.split()) <= 3 * DEFAULT_SKETCH_WIDTH
    assert {
        DEFAULT_SKETCH_WIDTH,
        4 * DEFAULT_SKETCH_WIDTH,
        64 * DEFAULT_SKETCH_WIDTH,
    } <= {row.after_difference.width for row in rows}


def test_recovers_small_edit_to_long_text_from_stored_fingerprints(spark):
    original = make_paragraphs(range(50_000))
    small_edit = make_paragraphs(range(3, 50_002))
    large_edit = make_paragraphs(range(500))
    diff_df = compare_versions(
        table(
            spark, "a b", [(original, small_edit), (make_paragraphs([]), large_edit)]
        ),
        "a",
        "b",
    )
    sketches = (deserialize_sketch(col(f"{name}_fingerprint")) for name in "ab")
    rows = diff_df.select(
        "b_difference.*", subtract_and_peel(*sketches).alias("alone")
    ).collect()
    small_diff, large_diff = sorted(rows, key=lambda row: len(row.added))
    assert small_diff.alone[:4] == (
        small_diff.removed,
        small_diff.added,
        True,
        small_diff.kept_ends,
    )
    assert len(small_diff.removed) == 3
    assert not large_diff.alone.complete and set(large_diff.alone.added) < set(
        large_diff.added
    )


def test_revised_paragraph_has_higher_similarity_than_unrelated_one(spark):
    prefix, middle, suffix, unrelated = (generate_text(seed, 20) for seed in range(4))
    expected = {
        prefix + middle + suffix: (0, 1),
        prefix + unrelated + suffix: (2, 0.5),
        prefix + middle + unrelated: (1, 0.2),
        unrelated + middle + suffix: (1, 0.2),
        unrelated: (0, 0),
    }
    pairs = table(
        spark, "a b", [(prefix + middle + suffix, version) for version in expected]
    )
    rows = compare_versions(pairs, "a", "b").select("b", "b_difference.*").collect()
    assert {row.b: (row.kept_ends, round(row.likeness, 9)) for row in rows} == expected


def test_handles_edge_case_rows(odd):
    docs = odd.withColumn("edited", concat("lang", lit(f"\n{generate_text(1, 80)}")))
    docs = docs.withColumns(
        dict.fromkeys(["version_0", "text_fingerprint"], lit("extra"))
    )
    rows = compare_versions(docs, "text", "edited").collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert_exact_difference(row, "text", "edited")
        assert row.version_0 == row.row == "extra"


def test_empty_input_produces_no_differences(empty):
    assert compare_versions(empty, "text", "text").collect() == []
