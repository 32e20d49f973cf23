"""Mixing documents to target weights of domains with soft membership.

A classifier trained on a labelled table gives every document a probability for each domain.  Each document
then gets a rate, the number of times it should be used, so that the expected tokens of every domain match the
targets.  The rates solve a nonnegative least-squares problem by projected gradient steps: each step is one
Spark aggregation to a row of domain totals, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.language import LanguageModel, class_probabilities, fit_language_model

PULL = 1e-3  # weight of staying near a rate of one, which makes the solution unique


def _rates(chances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Rates after the given steps; a document's rate depends on its own probabilities and the domain errors only."""
    rate = np.ones(len(chances))
    for errors in history:
        rate = np.maximum(0.0, rate - (chances @ errors + PULL * (rate - 1)) / (1 + PULL))
    return rate


def smoothed_targets(totals: Mapping[str, float], power: float = 0.7) -> dict[str, float]:
    """Target shares between the natural ones (power 1) and equal ones (power 0)."""
    raised = {d: max(t, 0.0) ** power if t > 0 else 0.0 for d, t in totals.items()}
    whole = sum(raised.values()) or 1.0
    return {d: v / whole for d, v in raised.items()}


def mixing_rates(docs: DataFrame, key: Column, text: Column, domain: Column, targets: Mapping[str, float] | None = None,
                 model: LanguageModel | None = None, tolerance: float = 1e-3, max_steps: int = 60) -> DataFrame:
    """Rows (key, tokens, domains, chances, rate) for every row of ``docs``.

    ``domain`` labels the training rows (NULL: no example) and is not used otherwise.  ``targets`` are the wanted
    shares of the expected tokens by domain, smoothed natural shares by default; the total stays as it is.  Tokens
    are words between white space.  NULL and empty texts have no tokens and rate 1, as all rows have when no label
    exists.  Domains without expected tokens cannot be reached and are left out of the targets.
    """
    model = model or fit_language_model(docs, text, domain)
    domains = model.labels
    rows = docs.select(key.alias("key"), text.alias("text"))

    @F.pandas_udf("tokens long, chances array<double>")
    def belong(texts: pd.Series) -> pd.DataFrame:
        whole = texts.fillna("").tolist()
        return pd.DataFrame({"tokens": [len(t.split()) for t in whole], "chances": list(class_probabilities(model, whole))})

    members = rows.select("key", belong("text").alias("m")).select("key", "m.*").checkpoint()
    steps: list[np.ndarray] = []

    def rate_column() -> Column:
        history = np.array(steps)

        @F.pandas_udf("double")
        def rate(chances: pd.Series) -> pd.Series:
            return pd.Series(_rates(np.stack(chances.to_numpy()), history))

        return F.when(F.col("tokens") > 0, rate("chances")).otherwise(1.0) if steps else F.lit(1.0)

    def totals() -> np.ndarray:
        rated = members.where("tokens > 0").select((F.col("tokens") * rate_column()).alias("use"), "chances")
        sums = rated.agg(*[F.sum(F.col("use") * F.col("chances")[i]) for i in range(len(domains))]).first()
        return np.array([s or 0.0 for s in sums])

    if domains:
        base = totals()
        wanted = targets or smoothed_targets(dict(zip(domains, base)))
        goal = np.array([wanted.get(d, 0.0) if b > 0 else 0.0 for d, b in zip(domains, base)])
        goal = goal / (goal.sum() or 1.0) * base.sum()
        now = base
        while len(steps) < max_steps and np.abs(now - goal).max() > tolerance * max(base.sum(), 1.0):
            steps.append(np.where(base > 0, (now - goal) / np.maximum(base, 1e-9), 0.0))
            now = totals()
    names = F.array(*[F.lit(d) for d in domains]) if domains else F.array().cast("array<string>")
    return members.select("key", "tokens", names.alias("domains"), "chances", rate_column().alias("rate"))
