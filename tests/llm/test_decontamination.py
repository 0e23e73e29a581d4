"""Test decontamination on injected copies and paraphrases, and its components against brute force."""

import functools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tillwatch.llm import decontamination, queries
from tillwatch.llm.characters import word_hashes
from tillwatch.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tillwatch.llm.latent_space import SPARSE_ROW_SCHEMA, right_singular_vectors
from tillwatch.llm.passage_search import Thresholds, longest_common_subsequence, tf_idf

BENCHMARK_ITEMS = [generate_text(f"item {n}", 14 + n % 46) for n in range(300)]


def paraphrase(item, seed):
    """Replace every fourth word, insert one and swap two, leaving the trailing words unchanged."""
    words, rng = item.split(), random.Random(seed)
    for position in range(rng.randrange(4), len(words) * 3 // 4, 4):
        words[position] = generate_text((seed, position), 1, "south")
    words[0], words[1] = words[1], words[0]
    words.insert(5, "also")
    return " ".join(words)


def inject_passage(passage, seed):
    return f"{generate_text(seed, 40 + seed % 23)} {passage} {generate_text(-seed, seed % 31)}"


def collect_matched_items(result):
    return {
        row.doc_id: [match.item_id for match in row.matches] for row in result.collect()
    }


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_bit_vector_lcs_matches_recursive_reference(first, second):
    @functools.cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return max(
            (a[0] == b[0]) + lcs_length(a[1:], b[1:]),
            lcs_length(a[1:], b),
            lcs_length(a, b[1:]),
        )

    assert longest_common_subsequence(first, second) == lcs_length(first, second)


def test_word_hashes_ignore_case_and_position():
    words = [*generate_text(1, 30_000).split(), "x" * 200_000, "Été", "42"]
    hash_by_word = {word: word_hashes(word.lower()).item() for word in set(words)}
    assert word_hashes("“" + ", ".join(words)).tolist() == [
        hash_by_word[word] for word in words
    ]
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_randomized_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 5)) * [9, 7, 5, 3, 2] @ rng.normal(size=(5, 700))
    matrix = (matrix + rng.normal(size=matrix.shape)).astype("f4")
    rows = pa.table(
        [[list(range(700))] * 300, matrix.tolist()], schema=SPARSE_ROW_SCHEMA
    )
    vectors = right_singular_vectors(spark.createDataFrame(rows).repartition(3), 700, 5)
    assert np.abs(np.linalg.svd(matrix).Vh[:5] @ vectors) == pytest.approx(
        np.eye(5), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(30)]
    passages = [
        " ".join(rng.choices(rng.sample(vocabulary, 6), k=64)) for _ in range(5004)
    ]
    items, corpus = passages[:4], passages[4:]
    docs = documents(spark, enumerate(map(" ".join, zip(corpus[::2], corpus[1::2]))))
    captured_args = []
    monkeypatch.setattr(
        decontamination, "PassageIndex", lambda *args: captured_args.extend(args)
    )
    find_contamination(
        docs, table(spark, "item_id text", enumerate(items)), SearchConfig(rank=20)
    )
    _, idf, terms, basis = captured_args
    vocab_terms = tf_idf(word_hashes(" ".join(vocabulary)), idf)[0]
    matrix = np.zeros((len(passages), len(vocab_terms)))
    for row, passage in zip(matrix, passages):
        passage_terms, weights = tf_idf(word_hashes(passage), idf)
        row[vocab_terms.searchsorted(passage_terms)] = weights
    matrix[len(items) :] *= np.sqrt(0.5 * len(items) / len(corpus))
    latent = matrix @ basis[terms.searchsorted(vocab_terms)]
    eigenvalues = np.linalg.svdvals(matrix)[:20] ** 2
    assert latent.T @ latent == pytest.approx(np.diag(eigenvalues), abs=1e-4)


@pytest.mark.parametrize("block_bytes", [SearchConfig.block_bytes, 50_000])
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, block_bytes):
    copies = [
        (n, inject_passage(item.upper().replace(" ", ", "), n))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [
        (1000 + n, inject_passage(paraphrase(item, n), 1000 + n))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    shuffled = [
        (2000 + n, " ".join(sorted(BENCHMARK_ITEMS[n].split()))) for n in range(20, 46)
    ]
    clean = [(3000 + n, generate_text(3000 + n, 400)) for n in range(200)] + shuffled
    docs = documents(spark, copies + paraphrases + clean)
    benchmark = table(spark, "item_id text", enumerate(BENCHMARK_ITEMS))
    matches = collect_matched_items(
        find_contamination(docs, benchmark, SearchConfig(block_bytes=block_bytes))
    )
    assert all(matches[n] == [n] for n, _ in copies)
    assert np.mean([matches[n] == [n - 1000] for n, _ in paraphrases]) >= 0.95
    assert not any(matches[n] for n, _ in clean)


def test_candidate_recall_against_exhaustive_search(spark):
    texts = [
        inject_passage(paraphrase(item, n), n)
        for n, item in enumerate(BENCHMARK_ITEMS[:60])
    ]
    docs = documents(spark, enumerate(texts)).select("text")
    items = pa.table({"text": BENCHMARK_ITEMS, "answer": [""] * len(BENCHMARK_ITEMS)})
    index = decontamination.build_index(items, docs, decontamination.compute_idf(docs))
    hashes = list(map(word_hashes, texts))
    thresholds = Thresholds()
    all_pairs = [
        (text_index, first_word, item)
        for text_index, words in enumerate(hashes)
        for first_word in range(0, len(words), 8)
        for item in range(len(BENCHMARK_ITEMS))
    ]
    expected = {
        (t, item)
        for t, start, item in all_pairs
        if index.check(hashes[t], start, item, thresholds)
    }
    actual = {
        (t, m.item)
        for t, matches in enumerate(index.search(hashes, thresholds))
        for m in matches
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 50
    assert (
        len(list(index.candidates(hashes, thresholds.min_cosine)))
        < len(all_pairs) / 100
    )


def test_flags_verbatim_copies_regardless_of_cosine_similarity(spark):
    items = [generate_text(f"short {n}", 6 + n) for n in range(20)]
    texts = [
        f"{generate_text(n, n)} {item} {generate_text(-n, n % 3)}"
        for n, item in enumerate(items)
    ]
    benchmark = table(spark, "item_id text", enumerate([*items, *BENCHMARK_ITEMS]))
    config = SearchConfig(thresholds=Thresholds(min_cosine=1))
    rows = find_contamination(
        documents(spark, enumerate(texts)), benchmark, config
    ).collect()
    matches = {
        r.doc_id: [(m.item_id, m.first_word, m.lcs_share) for m in r.matches]
        for r in rows
    }
    assert matches == {n: [(n, n - n % 8, 1)] for n in range(20)}


def test_flags_long_excerpts_at_any_offset_and_ignores_short_ones(spark):
    items = {
        size: generate_text(f"long {size}", size).split() for size in (20, 59, 128, 191)
    }
    long_spans = [(20, 0, 15), (59, 0, 44), (128, 33, 110)]
    long_spans += [
        (size, start, start + 32) for size in items for start in range(size - 31)
    ]
    short_spans = [(20, 0, 12), (59, 0, 29), (128, 50, 70)]
    texts = [
        " ".join(items[size][start:stop])
        for size, start, stop in long_spans + short_spans
    ]
    texts.append(paraphrase(" ".join(items[128][32:96]), 0))
    docs = documents(
        spark, [(n, inject_passage(text, n)) for n, text in enumerate(texts)]
    )
    benchmark = table(
        spark, "item_id text", [(n, " ".join(words)) for n, words in items.items()]
    )
    matches = collect_matched_items(find_contamination(docs, benchmark))
    assert sum(
        matches[n] == [size] for n, (size, _, _) in enumerate(long_spans)
    ) == len(long_spans)
    assert [matches[n] for n in range(len(long_spans), len(texts))] == [
        [],
        [],
        [],
        [128],
    ]


def test_flags_paraphrase_only_when_answer_is_present(spark):
    benchmark = table(
        spark, "name question solution", [("q1", BENCHMARK_ITEMS[30], "forty two")]
    )
    paraphrased = paraphrase(BENCHMARK_ITEMS[30], 1).rsplit(" ", 5)[0]
    texts = [
        f"{paraphrased}? Forty-two.",
        f"{paraphrased}? Unknown.",
        BENCHMARK_ITEMS[30],
        "forty two",
    ]
    docs = documents(
        spark, [(n, inject_passage(text, n)) for n, text in enumerate(texts)]
    )
    config = SearchConfig(
        item_id_col="name", item_text_col="question", answer_col="solution"
    )
    matches = collect_matched_items(find_contamination(docs, benchmark, config))
    assert matches == {0: ["q1"], 1: [], 2: ["q1"], 3: []}


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(row.text)
        for row in queries.load_benchmark(spark, medium_dir).collect()
    ]
    texts = {
        r.doc_id: normalize(r.text)
        for r in queries.load_documents(spark, medium_dir).collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = queries.benchmark_contamination(spark, medium_dir).collect()
    assert {row.doc_id: row.contaminated for row in rows} == expected and any(
        expected.values()
    )


def test_handles_edge_case_rows(spark, odd):
    long_doc_suffix = " ".join(edge_case_rows()[-1][1].split()[-200:])
    too_short = generate_text(3, 4, "south")
    items = [
        (None, long_doc_suffix),
        *[(1, generate_text(1, 80))] * 2,
        (2, None),
        (3, ""),
        (4, too_short),
    ]
    benchmark = table(spark, "item_id text", items)
    rows = find_contamination(odd, benchmark).collect()
    assert len(rows) == odd.count()
    flagged = [
        (row.doc_id, [m.item_id for m in row.matches])
        for row in rows
        if row.contaminated
    ]
    assert_same_rows(flagged, [(1, [1]), (1, [1]), (5, [1]), (2**63 - 1, [None])])
    clean_df = drop_contaminated(odd, benchmark)
    assert (clean_df.columns, clean_df.count()) == (odd.columns, len(rows) - 4)


def test_empty_inputs_produce_no_matches(spark, odd, empty):
    benchmark = table(spark, "item_id text", enumerate(BENCHMARK_ITEMS[:2]))
    assert find_contamination(empty, benchmark).collect() == []
    assert drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
