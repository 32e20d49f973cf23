"""Reproducible sampling and splitting decided per row key.

Each row gets ``u = first 8 hex digits of md5('<seed>:<key>') / 2^32``, a uniform number
in [0, 1) that depends only on the seed and the key.  Keeping ``u < fraction`` therefore
gives the same sample on any cluster, partitioning or row order, keeps or drops rows that
share a key together, and needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_uniform(key: Column | str, seed: int) -> Column:
    """``u`` in [0, 1) from the seed and the key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key draws ``u < fraction``."""
    return df.filter(key_uniform(key, seed) < F.lit(float(fraction)))


def sample_strata_by_key(df: DataFrame, key: str, stratum: str, fractions: Mapping[str, float], seed: int) -> DataFrame:
    """Rows whose key draws below their stratum's fraction; unlisted strata (and NULL) get 0."""
    frac = F.lit(0.0)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(frac)
    return df.filter(key_uniform(key, seed) < frac)


def split_index(key: str, weights: Sequence[float], seed: int) -> Column:
    """The part (0-based) whose cumulative weight interval holds the key's ``u``."""
    total = sum(Decimal(str(w)) for w in weights)
    bounds, acc = [], Decimal(0)
    for w in weights[:-1]:
        acc += Decimal(str(w))
        bounds.append(float(acc / total))
    u = key_uniform(key, seed)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")
