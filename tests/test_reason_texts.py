"""Tests for reason text clustering against brute-force matching of each text to more common ones."""

import random

import numpy as np

from tests.builders import alert, make_alerts_df
from tillwatch.plans.reasons.texts import (
    CHARACTERS_PER_EDIT,
    MIN_SHARED_WORDS,
    cluster_reason_texts,
)

LETTERS = "abcdeilmnoprstuж𠀀"


def generate_reason_counts(num_reasons):
    # Synthetic reasons from a small vocabulary, each with a deliberately corrupted, rarer variant.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(LETTERS, k=rng.randint(3, 9))) for _ in range(101)
    ]
    counts = {}
    for i in range(num_reasons):
        words = rng.choices(vocabulary, k=rng.randint(*((4, 7) if i % 7 else (1, 14))))
        text = " ".join(words)
        counts[text] = 2
        if i % 5 == 0:
            text = " ".join(
                rng.sample([*words, rng.choice(vocabulary)], len(words) + 1)
            )
        for _ in range([0, 1, 1, 2, len(text) // CHARACTERS_PER_EDIT + 1][i % 5]):
            pos = rng.randrange(len(text))
            char = rng.choice(LETTERS)
            text = (
                text[:pos] + rng.choice(["", char, char + text[pos]]) + text[pos + 1 :]
            )
        counts.setdefault(" ".join(text.split()), 1)
    return counts


def edit_distance(source, target):
    row = range(len(target) + 1)
    for source_char in source:
        prev, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(prev[j] + (source_char != target_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_labels(counts):
    texts = sorted(counts, key=lambda text: (-counts[text], len(text), text))
    lengths = np.array([len(text) for text in texts])
    freqs = np.array(
        [[text.count(char) for text in texts] for char in LETTERS + " "], "i2"
    )
    num_unique = np.array([len(set(text.split())) for text in texts])
    inverted_index, labels = {}, {}
    for rank, text in enumerate(texts):
        words, shared = text.split(), np.zeros(rank)
        for word in set(words):
            shared[inverted_index.setdefault(word, [])] += 1
            inverted_index[word].append(rank)
        jaccard_match = (
            shared / (num_unique[:rank] + num_unique[rank] - shared) >= MIN_SHARED_WORDS
        )
        max_edits = lengths[:rank].clip(len(text)) // CHARACTERS_PER_EDIT
        # One edit changes the character counts and the length by at most two in total.
        l1_dist = abs(freqs[:, :rank] - freqs[:, [rank]]).sum(0) + abs(
            lengths[:rank] - len(text)
        )
        prefixes = (" ".join(words[:size]) for size in range(len(words) - 1, 0, -1))
        matches = [prefix for prefix in prefixes if prefix in labels] + [
            texts[idx]
            for idx in np.flatnonzero(jaccard_match | (l1_dist <= 2 * max_edits))
            if jaccard_match[idx] or edit_distance(text, texts[idx]) <= max_edits[idx]
        ]
        labels[text] = labels[matches[0]] if matches else text
    return labels


def test_clustering_matches_brute_force_on_ten_thousand_texts(spark):
    counts = generate_reason_counts(5300)
    alerts = make_alerts_df(
        spark, [alert(razones=[t]) for t, n in counts.items() for _ in range(n)]
    )
    actual = dict(cluster_reason_texts(alerts).select("razon", "group_label").collect())
    expected = brute_force_labels(counts)
    assert len(actual) == len(expected) > 10_000
    num_mismatches = sum(actual[text] != label for text, label in expected.items())
    assert num_mismatches == 0, f"{num_mismatches} of {len(expected)} labels differ"
