"""Feature engineering with a fit step and an apply step.

*Fit* is one aggregation over the whole table that returns a single row of statistics
per column (percentile edges, extremes, moments).  That row is small and of fixed size,
so it is brought to the driver as model parameters, exactly as Spark ML scalers do, and
*apply* is then one narrow projection with the parameters as literals: no join, no
window and no second pass over the data.

Exact percentiles come from ``strata.operators.quantiles.exact_percentiles``, which locates
the needed ranks with distributed passes instead of one buffer of all distinct values;
``approx=True`` uses ``percentile_approx`` sketches instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quantiles import exact_percentiles

QUANTILE_EDGES = [0.2, 0.4, 0.6, 0.8]
QUARTILES = [0.25, 0.5, 0.75]
UNIFORM_BINS = 5


@dataclass(frozen=True)
class ColumnStats:
    edges: list[float | None]
    q25: float | None
    median: float | None
    q75: float | None
    min: float | None
    max: float | None
    max_abs: float | None
    mean: float | None
    stddev: float | None


def fit_numeric(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 100000) -> dict[str, ColumnStats]:
    """Whole-table statistics of each numeric column (non-null values, repeats included).

    Extremes and moments of all columns come from one aggregation; percentiles from the
    exact distributed operator (or one sketch aggregation with ``approx``).
    """
    probs = QUANTILE_EDGES + QUARTILES
    aggs = []
    if approx:
        arr = F.array(*[F.lit(p) for p in probs])
        aggs += [F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"p{i}") for i, c in enumerate(columns)]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"mn{i}"),
            F.max(x).alias(f"mx{i}"),
            F.max(F.abs(x)).alias(f"ma{i}"),
            F.avg(x).alias(f"av{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
        ]
    row = df.agg(*aggs).first()
    if approx:
        pcts = {c: list(row[f"p{i}"] or [None] * len(probs)) for i, c in enumerate(columns)}
    else:
        pcts = exact_percentiles(df, columns, probs)
    out = {}
    for i, c in enumerate(columns):
        values = pcts[c]
        q = values[len(QUANTILE_EDGES):]
        out[c] = ColumnStats(
            edges=values[:len(QUANTILE_EDGES)],
            q25=q[0], median=q[1], q75=q[2],
            min=row[f"mn{i}"], max=row[f"mx{i}"], max_abs=row[f"ma{i}"],
            mean=row[f"av{i}"], stddev=row[f"sd{i}"],
        )
    return out


def fit_categories(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in alphabetical order, each of which names an output column."""
    return [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column).collect()]


def _lit(v) -> Column:
    return F.lit(v).cast("double")


def _ratio(num: Column, den) -> Column:
    """``num / den``; NULL when the denominator is NULL or zero."""
    d = _lit(den)
    return F.when(d.isNotNull() & (d != 0), num / d)


def quantile_bin(x: Column, s: ColumnStats) -> Column:
    """1 + number of percentile edges strictly below x."""
    below = sum((F.when(x > _lit(e), 1).otherwise(0) for e in s.edges), F.lit(0))
    return F.when(x.isNotNull() & F.lit(all(e is not None for e in s.edges)), F.lit(1) + below).cast("int")


def uniform_bin(x: Column, s: ColumnStats, k: int = UNIFORM_BINS) -> Column:
    """Equal-width bin 1..k over [min, max]; the maximum falls in bin k."""
    width = _ratio(F.lit(float(k)) * (x - _lit(s.min)), None if s.max is None or s.min is None else s.max - s.min)
    # ``least`` skips NULLs, so a NULL width is kept NULL explicitly.
    return F.when(width.isNotNull(), F.least(F.lit(k), F.lit(1) + F.floor(width))).cast("int")


def robust_scaled(x: Column, s: ColumnStats) -> Column:
    iqr = None if s.q75 is None or s.q25 is None else s.q75 - s.q25
    return _ratio(x - _lit(s.median), iqr)


def max_abs_scaled(x: Column, s: ColumnStats) -> Column:
    return _ratio(x, s.max_abs)


def min_max_scaled(x: Column, s: ColumnStats, new_min: float = 0.0, new_max: float = 1.0) -> Column:
    span = None if s.max is None or s.min is None else s.max - s.min
    unit = _ratio(x - _lit(s.min), span)
    if new_min == 0.0 and new_max == 1.0:
        return unit
    return unit * F.lit(new_max - new_min) + F.lit(new_min)


def logged(x: Column, base: float = 10.0, offset: float = 0.0) -> Column:
    """``log_base(x + offset)`` where ``x + offset > 0``, else NULL."""
    y = x + F.lit(offset) if offset else x
    return F.when(y > 0, F.log10(y) if base == 10.0 else F.log(float(base), y))


def binarized(x: Column, s: ColumnStats) -> Column:
    """1 at or above the median, 0 below, NULL for NULL."""
    return F.when(x.isNotNull() & F.lit(s.median is not None), F.when(x >= _lit(s.median), 1).otherwise(0)).cast("int")


def standardized(x: Column, s: ColumnStats) -> Column:
    return _ratio(x - _lit(s.mean), s.stddev)


def interactions(columns: Sequence[str]) -> list[Column]:
    """For each pair a before b: ``a_x_b_interaction`` = a*b and ``a_plus_b_interaction`` = a+b."""
    out = []
    for a, b in combinations(columns, 2):
        out.append((F.col(a) * F.col(b)).alias(f"{a}_x_{b}_interaction"))
        out.append((F.col(a) + F.col(b)).alias(f"{a}_plus_{b}_interaction"))
    return out


def category_codes(df: DataFrame, column: str) -> DataFrame:
    """Table (column, code) of the distinct non-null values with their alphabetical index from 0.

    Only distinct values reach the ordering, and codes are joined to rows, so their number is not limited.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return values.select(column, (F.row_number().over(Window.orderBy(column)) - 1).cast("int").alias("code"))


def one_hot(c: Column, name: str, categories: Sequence[str]) -> list[Column]:
    """``is_<name>__<value>``: 1 when equal, else 0 (NULL too).

    Column names ignore case, so a value that differs from an earlier one in case only gets the suffix ``_2``,
    ``_3`` and so on.
    """
    seen: dict[str, int] = {}
    flags = []
    for v in categories:
        count = seen[v.lower()] = seen.get(v.lower(), 0) + 1
        flag = F.coalesce((c == F.lit(v)).cast("int"), F.lit(0))
        flags.append(flag.alias(f"is_{name}__{v}" + (f"_{count}" if count > 1 else "")))
    return flags
