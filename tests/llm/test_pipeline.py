"""End-to-end tests for the corpus pipeline and shared properties of its operators' query plans."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.builders import table
from tests.comparison import assert_same_rows, plan_of
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tillwatch.llm import decontamination, queries
from tillwatch.llm.fingerprints import compare_versions
from tillwatch.storage import materialize

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, "item_id text", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def ids_after_each_stage(spark, docs, data_dir):
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        yield Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_drops_only_its_target_rows(spark, data_dir):
    languages = list(SYLLABLES) * 30
    clean_rows = [
        (n, generate_text(n, 60, lang), lang, "abc"[n // 30])
        for n, lang in enumerate(languages)
    ]
    bad_rows = [
        (100, "12345 !!!", "north", "a"),
        (101, clean_rows[0][1].replace(" ", "\n"), "north", "b"),
        (102, f"{generate_text(102, 60)} {BENCHMARK_ITEM}", "north", "c"),
    ]
    identified, deduplicated, decontaminated, mixed, encoded = ids_after_each_stage(
        spark, documents(spark, clean_rows + bad_rows), data_dir
    )
    assert decontaminated == Counter(range(90))
    assert (identified - deduplicated, deduplicated - decontaminated) == (
        {101: 1},
        {102: 1},
    )
    # A word budget of 135 documents is split 5:2:1, with the first source capped at 2x its 30.
    assert [
        sum(mixed[n] for n in range(start, start + 30)) for start in (0, 30, 60)
    ] == [60, 50, 25]
    assert encoded == mixed


def test_all_stages_handle_edge_case_rows(spark, odd, data_dir):
    *_, mixed, encoded = ids_after_each_stage(spark, odd, data_dir)
    assert encoded == mixed and mixed.keys() == {1, None, 2**63 - 1}


def test_all_stages_handle_empty_corpus(spark, empty, data_dir):
    empty.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_scan_shard_and_fingerprint_plans_avoid_python_udfs_and_cross_joins(
    spark, small_dir, odd, monkeypatch
):
    plans, original_init = [], DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    results = queries.secret_findings(spark, small_dir), queries.document_shards(
        spark, small_dir
    )
    plans += map(plan_of, [*results, compare_versions(odd, "text", "lang")])
    forbidden_operators = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    assert len(plans) > 6 and not [
        op for op in forbidden_operators for plan in plans if op in plan
    ]


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.token_ids])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_decontamination_fits_on_full_input(spark, data_dir, monkeypatch):
    original_fit = decontamination.right_singular_vectors
    fit_row_counts = []

    def count_and_fit(df, *args):
        fit_row_counts.append(df.count())
        return original_fit(df, *args)

    monkeypatch.setattr(decontamination, "right_singular_vectors", count_and_fit)
    docs = documents(
        spark,
        [*((n, generate_text(n, 100)) for n in range(2500)), (-1, BENCHMARK_ITEM)],
    )
    decontaminated_df = corpus_pipeline.decontaminate(spark, docs, data_dir)
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(2500))
    # Two passages per clean document, plus the benchmark item and its copy in the corpus.
    assert fit_row_counts == [2 * 2500 + 2]
