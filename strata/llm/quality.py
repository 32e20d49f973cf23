"""Document quality by pairwise preferences: a Bradley-Terry model over text statistics.

Each preference says that one document is better than another.  The model gives every document the score
``w . features`` and takes the chance that a beats b to be ``sigmoid(score(a) - score(b))``; ``w`` minimises
the logistic loss on the feature differences.  A quantile of the scores then separates good from bad.  Every labelled
text serves: texts are dealt into small groups, and within a group each good text is preferred to each bad one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chars import DIGIT, LOWER, MARK, SPACE, UPPER, blocks, character_classes, flatten, range_sums
from strata.operators.quantiles import exact_percentiles

FEATURES = ("letters", "upper", "digits", "marks", "mark runs", "word length", "repeated words",
            "distinct words", "lone marks", "stops", "length", "no text")
WORD_SLOTS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the line from a raw score to one between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float
    cut_score: float


def text_features(texts: Sequence[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text, from all its characters and words."""
    out = np.zeros((len(texts), len(FEATURES)))
    for a, b in blocks(texts):
        out[a:b] = _block_features(texts[a:b])
    return out


def _block_features(texts: Sequence[str]) -> np.ndarray:
    points, starts, ends = flatten(texts, gap=1)
    classes = character_classes()[points]
    sums = lambda mask: range_sums(mask.view(np.uint8), starts, ends, np.int64)
    lower, upper, digits, marks = (sums(classes == c) for c in (LOWER, UPPER, DIGIT, MARK))
    solid = np.maximum(lower + upper + digits + marks, 1)
    runs = sums((classes == MARK) & np.append(False, classes[:-1] == MARK))
    stops = sums((points == ord(".")) | (points == ord(",")))

    filled = np.append(classes != SPACE, False)
    begin = np.flatnonzero(filled & ~np.append(False, filled[:-1]))
    finish = np.flatnonzero(~filled & np.append(False, filled[:-1]))
    first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    words = np.maximum(last - first, 1)
    length = finish - begin
    owner = np.repeat(np.arange(len(texts)), last - first)
    if len(begin):
        place = np.arange(len(points)) - np.repeat(begin, np.diff(np.append(begin, len(points)))) \
            if begin[0] == 0 else np.arange(len(points)) - np.concatenate(
                [np.zeros(begin[0], np.int64), np.repeat(begin, np.diff(np.append(begin, len(points))))])
        mixed = np.where(classes != SPACE, points.astype(np.uint64) * WORD_SLOTS[place & 63], np.uint64(0))
        names = np.add.reduceat(mixed, begin) + length.astype(np.uint64)
        names ^= names >> np.uint64(29)
        again = np.append(False, (names[1:] == names[:-1]) & (owner[1:] == owner[:-1]))
        repeated = np.bincount(owner, again, len(texts))
        alone = np.bincount(owner, (length == 1) & (classes[begin] == MARK), len(texts))
        keyed = np.sort((names << np.uint64(20)) | owner.astype(np.uint64))
        fresh = np.append(True, keyed[1:] != keyed[:-1])
        distinct = np.bincount((keyed[fresh] & np.uint64(0xFFFFF)).astype(np.int64), minlength=len(texts))
    else:
        repeated = alone = distinct = np.zeros(len(texts))
    return np.column_stack([
        (lower + upper) / solid, upper / solid, digits / solid, marks / solid, runs / solid,
        np.minimum(solid / words, 40) / 10, repeated / words, distinct / words ** 0.9, alone / words,
        stops / words, np.log1p(words) / 10, (lower + upper == 0).astype(float),
    ])


SLOPES = np.geomspace(0.05, 20, 60)


def _preferences(good: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Sums over all pairs of a good and a bad text at the weights ``w``: their number, the loss's slopes and its curvature."""
    lost = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - (bad @ w)[None], -30, 30)))
    bend = lost * (1 - lost)
    slopes = lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad
    mixed = good.T @ bend @ bad
    curvature = (good.T * bend.sum(axis=1)) @ good + (bad.T * bend.sum(axis=0)) @ bad - mixed - mixed.T
    return np.concatenate([[lost.size], slopes, curvature.ravel()])


def _weights(sums: Callable[[np.ndarray], np.ndarray], decay: float = 1e-3, steps: int = 12) -> np.ndarray:
    """The weights of least loss by Newton's method, from ``sums``, which adds up the preferences at given weights."""
    width = len(FEATURES)
    w = np.zeros(width)
    for _ in range(steps):
        pairs, slopes, curvature = np.split(sums(w), [1, width + 1])
        step = np.linalg.solve(curvature.reshape(width, width) / pairs + decay * np.eye(width), slopes / pairs - decay * w)
        w = w + step * min(1, 3 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def _losses(score: np.ndarray, good: np.ndarray, cut: float, cut_score: float) -> np.ndarray:
    """Loss of the labels for each of ``SLOPES``."""
    margin = np.clip(math.log(cut_score / (1 - cut_score)) + np.outer(SLOPES, score - cut), -30, 30)
    return np.log1p(np.exp(np.where(good, -margin, margin))).sum(axis=1)


def _flat(cut_score: float) -> QualityModel:
    width = len(FEATURES)
    return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0, cut_score)


def train(examples: Sequence[tuple[str, int]], cut_score: float = 0.3) -> QualityModel:
    """Fit the model from good (1) and bad (0) texts in memory.

    The cut is the quantile of the example scores that leaves the labelled share of bad texts below it;
    it is mapped to ``cut_score``, and a slope fitted to the labels spreads the other scores around it.
    With only one kind of label no preference exists and every text scores ``cut_score``.
    """
    raw = text_features([t for t, _ in examples])
    good = np.array([label == 1 for _, label in examples], dtype=bool)
    if not good.any() or good.all():
        return _flat(cut_score)
    mean, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-6
    x = (raw - mean) / scale
    w = _weights(lambda w: _preferences(x[good], x[~good], w))
    cut = float(np.quantile(x @ w, np.mean(~good)))
    return QualityModel(mean, scale, w, cut, float(SLOPES[_losses(x @ w, good, cut, cut_score).argmin()]), cut_score)


def _total(rows: DataFrame, sums: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Sum of what ``sums`` finds in the batches of ``rows``; each task returns one list of numbers."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [sums(batch) for batch in batches if len(batch)]
        if found:
            yield pd.DataFrame({"sums": [np.sum(found, axis=0)]})

    return np.sum([r["sums"] for r in rows.mapInPandas(part, "sums array<double>").collect()], axis=0)


def fit_quality_model(df: DataFrame, key: Column, features: Column, label: Column, cut_score: float = 0.3,
                      group: int = 256, rarer: int = 16) -> QualityModel:
    """Train as ``train`` does on all rows with a label, from their ``text_statistics``.

    Groups hold about ``group`` texts of the more frequent label and at least ``rarer`` of the other, which join several
    groups if they are few.
    """
    rows = df.select(key.alias("key"), features.alias("x"), (label == 1).alias("good")).where("good IS NOT NULL").checkpoint()
    places = range(len(FEATURES))
    found = rows.agg(F.count("*"), F.count_if("good"), *[F.avg(F.get("x", F.lit(i))) for i in places],
                     *[F.stddev_pop(F.get("x", F.lit(i))) for i in places]).first()
    count, good = found[:2]
    if good in (0, count):
        return _flat(cut_score)
    mean, scale = np.array(found[2:2 + len(FEATURES)]), np.array(found[2 + len(FEATURES):]) + 1e-6

    most, least = max(good, count - good), min(good, count - good)
    groups = math.ceil(most / group)
    copies = F.when(F.col("good") == F.lit(2 * good >= count), 1).otherwise(min(groups, math.ceil(rarer * groups / least)))
    dealt = rows.select("x", "good", F.xxhash64("key").alias("hash"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    packed = dealt.groupBy(F.pmod(F.pmod("hash", F.lit(groups)) + F.col("copy"), F.lit(groups))).agg(
        F.flatten(F.collect_list(F.when(F.col("good"), F.col("x")))).alias("good"),
        F.flatten(F.collect_list(F.when(~F.col("good"), F.col("x")))).alias("bad")).select("good", "bad").checkpoint()

    def standard(values: np.ndarray) -> np.ndarray:
        return (np.asarray(values).reshape(-1, len(mean)) - mean) / scale

    w = _weights(lambda w: _total(packed, lambda b: sum(_preferences(standard(g), standard(d), w) for g, d in zip(b["good"], b["bad"]))))
    model = QualityModel(mean, scale, w, 0.0, 1.0, cut_score)
    scored = rows.select("good", _raw_score(model, F.col("x")).alias("score")).checkpoint()
    cut = exact_percentiles(scored, ["score"], [(count - good) / count])["score"][0]
    losses = _total(scored, lambda b: _losses(b["score"].to_numpy(), b["good"].to_numpy(bool), cut, cut_score))
    return QualityModel(mean, scale, w, cut, float(SLOPES[losses.argmin()]), cut_score)


def _raw_score(model: QualityModel, features: Column) -> Column:
    """``w . features`` of standardised features."""
    weights = F.lit((model.weights / model.scale).tolist())
    products = F.zip_with(features, weights, lambda x, w: x * w)
    return F.aggregate(products, F.lit(-float(model.mean @ (model.weights / model.scale))), lambda total, x: total + x)


def text_statistics(text: Column) -> Column:
    """Column with the array of ``FEATURES`` of a text column; NULL counts as the empty text."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts.fillna("").tolist())))

    return statistics(text)


def score_statistics(model: QualityModel, features: Column) -> Column:
    """Column of quality scores as ``score_quality`` gives them, from a column of ``text_statistics``."""
    margin = F.lit(math.log(model.cut_score / (1 - model.cut_score))) + model.slope * (_raw_score(model, features) - model.cut)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin))))


def quality_scores(model: QualityModel, texts: Sequence[str]) -> np.ndarray:
    score = ((text_features(texts) - model.mean) / model.scale) @ model.weights
    base = math.log(model.cut_score / (1 - model.cut_score))
    return 1 / (1 + np.exp(-np.clip(base + model.slope * (score - model.cut), -30, 30)))


def score_quality(model: QualityModel, text: Column) -> Column:
    """Column of quality scores between 0 and 1 for a text column; NULL counts as the empty text.

    A document is good when its score reaches the model's ``cut_score``.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(quality_scores(model, texts.fillna("").tolist()))

    return score(text)
