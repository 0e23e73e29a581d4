"""Test language identification on held-out documents and edge-case rows."""

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, documents, generate_text
from tillwatch.llm import language, queries, subword_model
from tillwatch.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_confidence,
)


def make_labelled_rows(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, make_labelled_rows(range(60), 50)))


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = dict(
        queries.load_documents(spark, medium_dir).select("doc_id", "lang").collect()
    )
    rows = queries.language_id(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.25 < len(held_out) / len(rows) < 0.4
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.accepted for row in held_out]) > 0.98


def test_scores_are_calibrated_on_single_words(model):
    cases = [
        (model.probabilities(text), lang)
        for _, text, lang in make_labelled_rows(range(100, 700), 1)
    ]
    accuracy = np.mean([model.labels[probs.argmax()] == lang for probs, lang in cases])
    assert 0.85 < accuracy < 1
    assert np.mean([probs.max() for probs, _ in cases]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_rejects_unknown_script(spark, model):
    docs = documents(
        spark,
        [(1, "это совсем другой язык " * 9), (2, generate_text("new", 30, "east"))],
    )
    assert [
        row.doc_id for row in filter_by_language_confidence(docs, model).collect()
    ] == [2]


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 5_000, 'south')} {generate_text(2, 20_000, 'east')}"
    assert model.labels[model.probabilities(text).argmax()] == "east"


def test_slicing_preserves_subword_counts(monkeypatch):
    text = f"{generate_text(1, 40)}, 12 x"
    expected = subword_model.subword_bag(text)
    monkeypatch.setattr(subword_model, "_SLICE_CHARS", 7)
    assert all(map(np.array_equal, subword_model.subword_bag(text), expected))
    # " ab " yields two unigrams, three bigrams, two trigrams and one 4-gram.
    assert subword_model.subword_bag("Ab")[1].sum() == 8


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = (
        make_labelled_rows(range(200), 10) + [(0, generate_text(0, 10), "north")] * 300
    )
    models = [
        fit_language_model(documents(spark, rows, n), texts_per_language=20)
        for n in (1, 5)
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)
    texts = documents(spark, rows).select("lang", "text")
    assert language._sample_per_language(texts, 20, 10**6, 0).count() == 60
    assert language._sample_per_language(texts, 20, 1, 0).count() == 3


def test_handles_edge_case_rows(odd):
    model = fit_language_model(odd)
    rows = identify_language(odd, model).collect()
    assert model.labels == ("north", "south") and len(rows) == odd.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == (row.lang or "north") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
    accepted_df = filter_by_language_confidence(odd, model)
    assert (accepted_df.columns, accepted_df.count()) == (
        odd.columns,
        sum(row.accepted for row in rows),
    )


def test_language_is_undetermined_without_training_data(spark, empty, model):
    assert identify_language(empty, model).count() == 0
    (row,) = identify_language(
        documents(spark, [(1, "text")]), fit_language_model(empty)
    ).collect()
    assert (row.lang_pred, row.accepted) == ("und", False)
