"""A text classifier that averages hashed subword embeddings and applies a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Probabilities
are calibrated by temperature scaling, with a temperature that depends on text length.
"""

import dataclasses
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwatch.llm.characters import LETTERS, fold_characters

BUCKET_BITS = 17
MAX_SUBWORD_CHARS = 4

_SLICE_CHARS = 1 << 13
_MULTIPLIER = np.uint32(0x9E3779B1)
# Candidate values of sharpness and half_trust for the calibration grid search.
_SHARPNESS_GRID = np.geomspace(0.25, 16, 25)
_SHRINKAGE_GRID = (0, 10, 30, 100, 300)


class Example(NamedTuple):
    """A labelled bag of subwords: a text's distinct hash buckets and their counts."""

    label: int
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """A classifier that scales logits by ``sharpness * n / (n + half_trust)`` for n subwords."""

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        """Predict label probabilities from all subwords. ``text`` must contain a letter."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in subword_buckets(text):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return _softmax(
            total @ self.weights * (self.sharpness / (count + self.half_trust))
        )


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield chunks of hash buckets for each word's character n-grams, including word boundaries."""
    padded = f" {text} "
    for start in range(0, len(padded), _SLICE_CHARS):
        codes = fold_characters(
            padded[start : start + _SLICE_CHARS + MAX_SUBWORD_CHARS - 1], LETTERS
        )
        is_letter = codes != 0
        hashes = (codes + 1) * _MULTIPLIER
        is_valid = is_letter
        ngram_hashes = []
        for size in range(1, MAX_SUBWORD_CHARS + 1):
            if size > 1:
                hashes = (hashes[:-1] ^ codes[size - 1 :]) * _MULTIPLIER
                # Only the first and last characters of a subword may be word boundaries.
                inner_mask = is_letter[size - 2 : -1]
                is_valid = (
                    inner_mask | is_letter[1:]
                    if size == 2
                    else inner_mask & is_valid[:-1]
                )
            ngram_hashes.append(hashes[:_SLICE_CHARS][is_valid[:_SLICE_CHARS]])
        yield np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


def subword_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(
        np.concatenate(list(subword_buckets(text))), return_counts=True
    )
    return buckets, counts.astype(np.uint32)


def train(
    examples: Sequence[Example],
    labels: Sequence[str],
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> SubwordModel:
    """Train with SGD on cross-entropy loss, decaying the learning rate linearly to zero.

    Embeddings are zero-initialized and there is no bias term, so unseen subwords favor no label.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, len(labels))).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        label, buckets, counts = examples[index]
        freqs = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Divide by the squared norm so the mean embedding's update is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), weights @ error
        )
        weights -= np.outer(hidden, error) / dimensions
    return SubwordModel(tuple(labels), embeddings, weights)


def calibrate(model: SubwordModel, holdout: Sequence[Example]) -> SubwordModel:
    """Grid-search for the temperature that maximizes the likelihood of held-out examples.

    As in Platt scaling, targets are smoothed, with stronger smoothing for smaller holdout sets.
    """
    if not holdout:
        return model
    sums = np.stack(
        [counts @ model.embeddings[buckets] for _, buckets, counts in holdout]
    )
    logits = sums @ model.weights
    lengths = np.array([[example.counts.sum()] for example in holdout])
    smoothing = 1 / (len(holdout) + 2)
    targets = np.full(logits.shape, smoothing / len(model.labels))
    targets[np.arange(len(holdout)), [example.label for example in holdout]] += (
        1 - smoothing
    )

    def loss(params: tuple[float, float]) -> float:
        sharpness, shrinkage = params
        predicted = _softmax(logits * (sharpness / (lengths + shrinkage)))
        return -(targets * np.log(predicted + 1e-12)).sum()

    sharpness, shrinkage = min(
        itertools.product(_SHARPNESS_GRID, _SHRINKAGE_GRID), key=loss
    )
    return dataclasses.replace(
        model, sharpness=float(sharpness), half_trust=float(shrinkage)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
