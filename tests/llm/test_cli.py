"""End-to-end tests for every corpus CLI command. The texts and the password are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.builders import table
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tillwatch.llm import cli
from tillwatch.llm.queries import TOKENIZER
from tillwatch.llm.token_store import TokenStream
from tillwatch.llm.tokenizing import resolve_tokenizer_path

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (n, generate_text(n, 60, lang), lang, "ab"[n % 2])
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
DUPLICATE_ROW = (100, CLEAN_ROWS[0][1], "north", "c")
CONTAMINATED_ROW = (101, f"{generate_text(101, 60)} {BENCHMARK_ITEM}", "north", "c")
SECRET_ROW = (102, f"password=notreal1 {generate_text(102, 60)}", "north", "c")
ROWS = [*CLEAN_ROWS, DUPLICATE_ROW, CONTAMINATED_ROW, SECRET_ROW]
DOC_IDS = {row[0] for row in ROWS}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('corpus')}/documents"
    documents(spark, ROWS).write.parquet(path)
    return path


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_command(name, *options, input_path=corpus, output_subdir=""):
        cli.main(
            [
                name,
                f"--inputPath={input_path}",
                f"--outputPath={tmp_path}/out",
                *options,
            ],
            spark,
        )
        return spark.read.parquet(f"{tmp_path}/out/{output_subdir}").collect()

    return run_command


def test_languages(run):
    rows = run("languages", "--minConfidence=0.5")
    assert {
        row.doc_id for row in rows if row.accepted and row.lang_pred == row.lang
    } == DOC_IDS


def test_deduplicate(run):
    assert DOC_IDS - {row.doc_id for row in run("deduplicate", "--maxDistance=2")} == {
        DUPLICATE_ROW[0]
    }


def test_repeats(run):
    rows = run("repeats", "--minBytes=60")
    assert {row.doc_id: row.kept for row in rows if row.n_removed} == {
        DUPLICATE_ROW[0]: b""
    }


def test_decontaminate(spark, run, tmp_path):
    table(spark, "item_id text", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/items"
    )
    rows = run("decontaminate", f"--benchmarkPath={tmp_path}/items")
    assert DOC_IDS - {row.doc_id for row in rows} == {CONTAMINATED_ROW[0]}


def test_secrets(run, tmp_path):
    rows = run(
        "secrets", f"--ledgerPath={tmp_path}/ledger", "--pathColumns=source,doc_id"
    )
    findings = [
        (row.source, row.doc_id, *finding) for row in rows for finding in row.findings
    ]
    assert findings == [("c", SECRET_ROW[0], "assign", 0, 17)]


def test_compare(run):
    rows = run("compare", "--oldColumn=lang", "--newColumn=source")
    assert {
        row.doc_id for row in rows if row.source_difference.likeness == 0
    } == DOC_IDS


def test_mix(run):
    rows = run("mix", "--weights=a=2,b=1", "--words=2700", "--maxEpochs=2")
    assert sorted(row.source for row in rows) == ["a"] * 30 + ["b"] * 15


def test_shard(run):
    shards = run("shard", "--maxBytes=4000", output_subdir="directory")
    assert sum(row.n_docs for row in shards) == len(ROWS)
    assert len(shards) > 1 and all(row.n_bytes <= 4000 for row in shards)


def test_encode(run, tmp_path):
    run(
        "encode",
        f"--tokenizerPath={resolve_tokenizer_path(TOKENIZER)}",
        "--endId=2",
        output_subdir="manifest",
    )
    tokens = TokenStream(f"{tmp_path}/out")
    assert (tokens.between(0, len(tokens)) == 2).sum() == len(ROWS)


def test_count_does_not_overwrite_existing_output(run, tmp_path):
    token_file = tmp_path / "tokens.bin"
    np.array([7, 7, 0, 0, 9, 0], "<u4").tofile(token_file)
    rows = run("count", "--endId=0", "--dtype=<u4", input_path=token_file)
    assert sorted((row.start, row.n_tokens) for row in rows) == [(0, 3), (3, 1), (4, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        run("count", "--endId=0", input_path=token_file)
