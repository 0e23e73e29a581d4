"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import shutil

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tillwatch.llm import queries
from tillwatch.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    Rule,
    read_ledger,
    scan_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Maps each generic secret kind to (pattern, capture group to check, minimum group length).
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *" :='\"\n🚩é",
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "EXAMPLE0",
    "0123456789ab",
    "x",
]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def findings(result_df):
    return [
        (row.doc_id, [tuple(finding) for finding in row.findings])
        for row in result_df.collect()
    ]


def test_spans_equal_length_filtered_regex_matches(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(300)]
    texts += [
        "token: token : madeup",
        f"{generate_text(1, 50_000)} {('ab' * 12 + ' ') * 20_000}",
    ]
    expected = [
        (doc_id, reference_secret_spans(text)) for doc_id, text in enumerate(texts)
    ]
    assert {kind for _, spans in expected for kind, *_ in spans} == SECRET_RULES.keys()
    result_df = scan_secrets(
        documents(spark, enumerate(texts)), str(tmp_path), GENERIC_RULES
    )
    assert_same_rows(findings(result_df), expected)


def test_secret_findings_query_counts_and_hashes_generic_spans(spark, medium_dir):
    expected = []
    for row in queries.load_documents(spark, medium_dir).collect():
        spans = reference_secret_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_RULES]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(
        queries.secret_findings(spark, medium_dir).drop("spans").collect(), expected
    )


def test_detects_known_secret_formats(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-made-up-for-a-test",
        "jwt": "eyJmadeupxx.eyJmadeupxx.madeupxx",
        "url_password": "://user:madeup@",
    }
    docs = documents(spark, enumerate(f"é {text}!" for text in samples.values()))
    expected = [
        (n, [(kind, 2, 2 + len(samples[kind]))]) for n, kind in enumerate(samples)
    ]
    assert_same_rows(findings(scan_secrets(docs, str(tmp_path))), expected)


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    def run_scan(rows, rules):
        revisions_df = spark.createDataFrame(
            rows, "doc_id bigint, revision int, text string"
        )
        result_df = scan_secrets(
            revisions_df, f"{tmp_path}/ledger", rules, ["doc_id", "revision"]
        )
        ledger_rows = read_ledger(spark, f"{tmp_path}/ledger").collect()
        kinds_by_key = {
            row[:2]: [finding.kind for finding in row.findings]
            for row in result_df.collect()
        }
        return kinds_by_key, sum(len(row.rule_versions) for row in ledger_rows)

    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "madeup")
    history = [(1, 1, "pin 1234"), (1, 2, "pin gone")]
    history += [(n, 1, "madeup 123") for n in range(2, 60)]
    kinds_by_key, pair_count = run_scan(history, [pin_rule, word_rule])
    assert (
        kinds_by_key[1, 1],
        kinds_by_key[1, 2],
        kinds_by_key[59, 1],
        pair_count,
    ) == (["pin"], [], ["word"], 6)
    assert run_scan(history, [pin_rule, word_rule]) == (kinds_by_key, 6)

    history += [(1, 3, "pin 1234"), (2, 2, "new")]
    kinds_by_key, pair_count = run_scan(history, [pin_rule, word_rule])
    assert (kinds_by_key[1, 3], pair_count) == (["pin"], 8)
    kinds_by_key, pair_count = run_scan(history, [Rule("pin", r"\d{3}"), word_rule])
    assert (kinds_by_key[59, 1], pair_count) == (["word", "pin"], 12)

    for file in list(tmp_path.glob("ledger/*.parquet")):
        shutil.copy(file, file.with_name(f"twice-{file.name}"))
    assert run_scan(history, [Rule("pin", r"\d{3}"), word_rule]) == (kinds_by_key, 24)


def test_edge_case_rows(spark, odd, tmp_path):
    secrets_df = documents(
        spark, [(None, "token=madeup"), (7, "token=madeup"), (7, "token=madeup")]
    )
    docs = odd.unionByName(secrets_df.union(secrets_df), allowMissingColumns=True)
    expected = [
        (row.doc_id, reference_secret_spans(row.text)) for row in docs.collect()
    ]
    assert_same_rows(
        findings(scan_secrets(docs, str(tmp_path), DEFAULT_RULES)), expected
    )


def test_empty_input_returns_no_findings(empty, tmp_path):
    assert scan_secrets(empty, str(tmp_path)).collect() == []
