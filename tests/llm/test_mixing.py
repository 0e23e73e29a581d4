"""Test hash-threshold source mixing against a reference that sorts each source by hash."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparison import assert_same_rows, plan_of
from tests.llm.corpus import documents
from tillwatch.llm import queries
from tillwatch.llm.mixing import SizedCorpus


def reference_copy_counts(rows, target):
    epochs, remaining = divmod(target, sum(row.size for row in rows))
    for row in sorted(rows, key=lambda row: row.hash):
        yield row.doc_id, int(epochs) + (2 * remaining >= row.size)
        remaining -= row.size


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"a": 10, "b": 45, None: 1000, "d": 0, "e": 7}
    corpus = SizedCorpus(
        documents(spark, [(1, "w " * n, None, name) for name, n in sizes.items()])
    )
    mixes = corpus.nested_mixes(
        {"a": 5, "b": 2, None: 1, "d": 5}, [16, 200, 10**6], max_epochs=2
    )
    targets = [
        {row.source: row.target for row in mix.accounts().collect()} for mix in mixes
    ]
    expected = [(10, 4, 2, 0, 0), (20, 90, 90, 0, 0), (20, 90, 2000, 0, 0)]
    assert targets == [dict(zip(sizes, values, strict=True)) for values in expected]


def test_thresholds_match_sort_reference_and_mixes_are_nested(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id % 5) END"
    )
    docs = spark.range(9000).select(col("id").alias("doc_id"), source.alias("source"))
    corpus = SizedCorpus(
        docs.withColumn("text", lit("same")), size=col("doc_id") % 17 + 1
    )
    weights = dict.fromkeys([None, *"01234"], 1) | {"hot": 3}
    copy_counts = []
    for mix in corpus.nested_mixes(weights, [5_000, 30_000.5, 150_000], max_epochs=3):
        allocations = mix.accounts().collect()
        targets, by_source = {
            row.source: row.target for row in allocations
        }, defaultdict(list)
        for row in corpus.sizes.collect():
            by_source[row.origin.source].append(row)
        copy_counts.append(Counter({row.doc_id: row.copies for row in allocations}))
        expected = [
            pair
            for s in targets
            for pair in reference_copy_counts(by_source[s], targets[s])
        ]
        assert copy_counts[-1] == Counter(dict(expected))
    assert copy_counts[0] < copy_counts[1] < copy_counts[2]


def test_standard_mix_meets_targets_regardless_of_partitioning(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    docs = queries.load_documents(spark, medium_dir)
    assert {r.doc_id: r.size for r in rows} == {
        r.doc_id: len(r.text.encode().split()) for r in docs.collect()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert {row.copies for row in rows} == {0, 1, 2}
    assert_same_rows(
        queries.build_standard_mix(docs.repartition(5)).accounts().collect(), rows
    )
    assert "hashpartitioning" not in plan_of(
        queries.build_standard_mix(docs).documents()
    )


def test_handles_edge_case_rows(odd):
    mix = queries.build_standard_mix(odd)
    allocations = mix.accounts().collect()
    mixed_df = mix.documents()
    assert len(allocations) == odd.count() and all(
        row.taken <= 2 * row.size for row in allocations
    )
    assert mixed_df.columns == odd.columns and set(mixed_df.collect()) <= set(
        odd.collect()
    )
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_empty_input_produces_empty_mix(empty):
    mix = queries.build_standard_mix(empty)
    assert mix.accounts().collect() == mix.documents().collect() == []


def test_standard_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uff21", "🚩", None]
    docs = documents(
        spark,
        [
            (1, "w " * size, None, source)
            for source, size in zip(sources, [50, 20, 10] * 2)
        ],
    )
    targets = {
        row.source: row.target
        for row in queries.build_standard_mix(docs).accounts().collect()
    }
    assert [targets[source] for source in sources] == [75, 30, 15] * 2
