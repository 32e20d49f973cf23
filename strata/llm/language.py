"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its hashed letter n-grams; a linear layer turns the average
into one logit per language.  Embeddings and layer are trained together by stochastic gradient descent.
Because averaging and the linear layer commute, prediction looks up one precomputed score per n-gram
and language, so whole texts are scored in a few array passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chars import LOWER, UPPER, blocks, character_classes, flatten, range_sums
from strata.llm.samples import labelled_sample

UNDETERMINED = "und"
SIZES = (2, 4)
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language score of every n-gram bucket, and the calibration of the resulting confidence."""

    labels: tuple[str, ...]
    scores: np.ndarray  # languages x buckets
    bias: np.ndarray
    temperature: float
    threshold: float  # texts whose best language is less likely than this are rejected


def _grams(texts: Sequence[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram that starts with a letter, and the range of each text in that list."""
    points, starts, ends = flatten([t.lower() for t in texts], gap=max(SIZES))
    classes = character_classes()[points]
    letters = (classes == LOWER) | (classes == UPPER)
    clean = np.where(letters, points, np.uint32(32))
    at = np.flatnonzero(letters)
    found = np.empty((len(at), len(SIZES)), dtype=np.uint32)
    for k, size in enumerate(SIZES):
        mixed = np.full(len(at), size * 40503, dtype=np.uint32)
        for j in range(size):
            mixed = (mixed ^ clean[at + j]) * MULTIPLIERS[j]
            mixed ^= mixed >> np.uint32(15)
        found[:, k] = mixed >> np.uint32(32 - bits)
    return found, np.searchsorted(at, starts), np.searchsorted(at, ends)


def _probabilities(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def _logits(model: LanguageModel, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of logits per text, and its number of letters."""
    bits = int(model.scores.shape[1]).bit_length() - 1
    out, letters = np.zeros((len(texts), len(model.labels))), np.zeros(len(texts), dtype=np.int64)
    for a, b in blocks(texts):
        grams, starts, ends = _grams(texts[a:b], bits)
        letters[a:b] = ends - starts
        for c, scores in enumerate(model.scores):
            total = scores[grams[:, 0]]
            for k in range(1, len(SIZES)):
                total = total + scores[grams[:, k]]
            out[a:b, c] = range_sums(total, starts, ends)
    return out / (len(SIZES) * np.maximum(letters, 1))[:, None] + model.bias, letters


def train(examples: Sequence[tuple[str, str]], bits: int = 15, dimensions: int = 16, epochs: int = 8,
          rate: float = 1.0, reject_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit the model on (text, language) pairs; a fifth of them only calibrates the confidence.

    Calibration picks the temperature that makes the held-back texts most likely, then the rejection
    threshold below which at most ``reject_share`` of the rightly named held-back texts fall (never above
    one half).  Without examples the model knows no language and calls every text undetermined.
    """
    labels = tuple(sorted({label for _, label in examples}))
    if not labels:
        return LanguageModel((), np.zeros((0, 1 << bits), np.float32), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    examples = [examples[i] for i in rng.permutation(len(examples))]
    target = np.array([labels.index(label) for _, label in examples])
    grams, starts, ends = _grams([t for t, _ in examples], bits)
    bags = []
    for s, e in zip(starts, ends):
        buckets, counts = np.unique(grams[s:e], return_counts=True)
        bags.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    held = np.arange(len(examples)) % 5 == 4 if len(examples) >= 5 * len(labels) else np.zeros(len(examples), bool)
    embeddings = rng.normal(0, 0.1, (1 << bits, dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dimensions, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), dtype=np.float32)
    order = [i for i in np.flatnonzero(~held) if len(bags[i][0])]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(order):
            buckets, weights = bags[i]
            mean = weights @ embeddings[buckets]
            error = _probabilities((mean @ layer + bias)[None])[0].astype(np.float32)
            error[target[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * np.float32(0.1) * error
            # the n-grams of a text are many and each is light: scale the step to the text's largest weight
            embeddings[buckets] -= (step / max(float(weights.max()), 1e-6) * np.float32(0.2)) * np.outer(weights, back)
    model = LanguageModel(labels, np.ascontiguousarray((embeddings @ layer).T), bias, 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else np.arange(len(examples))
    logits, _ = _logits(model, [examples[i][0] for i in check])
    own = target[check]
    rows = np.arange(len(check))

    def loss(temperature: float) -> float:
        return -np.log(_probabilities(logits / temperature)[rows, own] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = _probabilities(logits / temperature)
    right = chances.argmax(axis=1) == own
    threshold = min(0.5, float(np.quantile(chances[right, own[right]], reject_share))) if right.any() else 0.0
    return LanguageModel(labels, model.scores, bias, float(temperature), threshold)


def fit_language_model(df: DataFrame, text: Column, label: Column, per_language: int = 400,
                       max_chars: int = 20_000) -> LanguageModel:
    """Train on a bounded sample: ``per_language`` labelled texts of at most ``max_chars`` characters each."""
    return train(labelled_sample(df, text, label, per_language, max_chars))


def class_probabilities(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """Calibrated probability of every label for each text; texts without letters get the same for all."""
    if not model.labels:
        return np.zeros((len(texts), 0))
    logits, letters = _logits(model, texts)
    return np.where(letters[:, None] > 0, _probabilities(logits / model.temperature), 1 / len(model.labels))


def predict(model: LanguageModel, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Best language, its calibrated probability and whether the model accepts the text, for each text."""
    if not model.labels:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    logits, letters = _logits(model, texts)
    chances = _probabilities(logits / model.temperature)
    best = chances.argmax(axis=1)
    score = np.where(letters > 0, chances[np.arange(len(texts)), best], 0.0)
    names = [model.labels[b] if n else UNDETERMINED for b, n in zip(best, letters)]
    return names, score, (letters > 0) & (score >= model.threshold)


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Column of struct(language, score, accepted) for a text column.

    A NULL, empty or letterless text is ``und`` with score 0 and not accepted.  Whole texts are read;
    ties go to the language that sorts first.
    """

    @F.pandas_udf("language string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, score, accepted = predict(model, texts.fillna("").tolist())
        return pd.DataFrame({"language": names, "score": score, "accepted": accepted})

    return identify(text)
