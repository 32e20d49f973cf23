"""Column statistics computed in one aggregation pass and returned as typed rows.

``DataFrame.describe`` returns text; these operators return numbers.  All statistics of
all columns are computed by a single ``agg`` (partial aggregation on every partition, one
tiny final merge), then turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000


def describe(df: DataFrame, columns: Sequence[str], quartiles: bool = False, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per column: count, mean, sample deviation, min, max (and approximate quartiles)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if quartiles:
            aggs.append(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}"))
    one_row = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        fields = [
            F.lit(c).alias("column"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
        ]
        if quartiles:
            fields += [F.col(f"q{i}")[j].alias(name) for j, name in enumerate(["q25", "q50", "q75"])]
        fields.append(F.col(f"max{i}").alias("max"))
        rows.append(F.struct(*fields))
    return one_row.select(F.inline(F.array(*rows)))


def pairwise_corr_cov(df: DataFrame, columns: Sequence[str], nulls_as_zero: bool = True) -> DataFrame:
    """Pearson correlation and sample covariance for every unordered pair, in column order.

    With ``nulls_as_zero`` a missing value counts as 0 (as ``DataFrame.corr``/``cov`` do);
    otherwise a pair with a missing side is skipped.  A zero deviation gives a NULL
    correlation instead of an error.
    """
    def val(c):
        x = F.col(c).cast("double")
        return F.coalesce(x, F.lit(0.0)) if nulls_as_zero else x

    pairs = list(combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = val(a), val(b)
        if not nulls_as_zero:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, xa), F.when(both, xb)
        aggs += [
            F.covar_samp(xa, xb).alias(f"cov{i}"),
            F.stddev_samp(xa).alias(f"sa{i}"),
            F.stddev_samp(xb).alias(f"sb{i}"),
        ]
    one_row = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.try_divide(F.col(f"cov{i}"), F.col(f"sa{i}") * F.col(f"sb{i}")).alias("corr"),
            F.col(f"cov{i}").alias("cov"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return one_row.select(F.inline(F.array(*rows)))
