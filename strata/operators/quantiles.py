"""Exact percentiles with linear interpolation, computed without a single-task value buffer.

An exact percentile needs the values at two ranks.  Spark's ``percentile`` aggregate keeps
every distinct value of a column in one buffer that a single task merges; this operator
finds the two ranks with distributed passes instead:

1. count each distinct value per column (one shuffle, partial counts on every mapper);
2. when a column has more distinct values than one task should walk, cut them into ranges
   with approximate quantiles (a bounded sketch) and count rows per range - a table of a
   few rows per range, small enough for the driver, where the range holding each wanted
   rank and the rank's offset inside it are found;
3. walk only those ranges' distinct values in order (a window per range) to pick the value
   at each wanted rank.

A value that holds a large share of all rows is one distinct value, so no step ever puts
a hot group into one task, and the driver only sees bucket counts and the picked values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), F.col(name).cast("double").alias("v")) for i, name in enumerate(columns)])
    return df.select(F.inline(pairs)).filter(F.col("v").isNotNull())


def exact_percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                      values_per_task: int = 200_000, accuracy: int = 10000) -> dict[str, list[float | None]]:
    """``{column: [percentile at each p]}`` over non-null values, as Spark's ``percentile`` defines it.

    For n values sorted ascending, position ``(n-1)*p`` between ranks ``lo`` and ``hi``
    gives ``(hi-pos)*v[lo] + (pos-lo)*v[hi]``; NULL when the column has no value.
    ``values_per_task`` bounds the distinct values one task walks in order; columns with
    fewer distinct values skip the range cutting altogether.
    """
    # Reused by several passes; the lineage is one aggregation, so a lost block is simply recomputed.
    counts = _long_values(df, columns).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    shape = {r["c"]: (r["d"], r["n"]) for r in counts.groupBy("c").agg(
        F.count(F.lit(1)).alias("d"), F.sum("n").alias("n")).collect()}
    ranges = {c: max(1, math.ceil(d / values_per_task)) for c, (d, _) in shape.items()}

    if all(k == 1 for k in ranges.values()):
        placed = counts.withColumn("b", F.lit(0))
        sizes = {c: {0: n} for c, (_, n) in shape.items()}
    else:
        edges = {}
        for c, k in ranges.items():
            if k > 1:
                cuts = F.array(*[F.lit(i / k) for i in range(1, k)])
                row = counts.filter(F.col("c") == c).agg(F.percentile_approx("v", cuts, accuracy).alias("e")).first()
                # Cut points must be finite and strictly increasing.
                edges[c] = sorted({e for e in row["e"] or [] if e is not None and math.isfinite(e)})
        # Ranges are found by binary search over the cut points (MLlib's Bucketizer), so a
        # column cut into many ranges costs log(ranges) comparisons per distinct value.
        parts = []
        for c in shape:
            rows = counts.filter(F.col("c") == c)
            if c in edges and edges[c]:
                splits = [float("-inf"), *edges[c], float("inf")]
                bucketizer = Bucketizer(splits=splits, inputCol="v", outputCol="_b", handleInvalid="keep")
                rows = bucketizer.transform(rows).withColumn("b", F.col("_b").cast("int")).drop("_b")
            else:
                rows = rows.withColumn("b", F.lit(0))
            parts.append(rows)
        placed = parts[0]
        for extra in parts[1:]:
            placed = placed.unionByName(extra)
        sizes = {}
        for r in placed.groupBy("c", "b").agg(F.sum("n").alias("n")).collect():
            sizes.setdefault(r["c"], {})[r["b"]] = r["n"]

    # Wanted ranks (0-based) per column, located as (bucket, offset inside the bucket).
    wanted: dict[tuple[int, int], list[tuple[int, int]]] = {}
    plan: dict[int, list[tuple[float, int, int]]] = {}
    for c in range(len(columns)):
        per_bucket = sorted(sizes.get(c, {}).items())
        total = sum(n for _, n in per_bucket)
        plan[c] = []
        if total == 0:
            continue
        for p in probs:
            pos = (total - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            plan[c].append((pos, lo, hi))
            for rank in {lo, hi}:
                start = 0
                for b, n in per_bucket:
                    if rank < start + n:
                        wanted.setdefault((c, b), []).append((rank, rank - start))
                        break
                    start += n

    picked: dict[tuple[int, int], float] = {}
    if wanted:
        keys = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(b).alias("b")) for c, b in wanted])
        chosen = placed.join(
            placed.sparkSession.range(1).select(F.inline(keys)), ["c", "b"], "left_semi"
        )
        ordered = Window.partitionBy("c", "b").orderBy("v")
        running = chosen.withColumn("_end", F.sum("n").over(ordered)).withColumn("_start", F.col("_end") - F.col("n"))
        targets = F.array(*[
            F.struct(F.lit(c).alias("tc"), F.lit(b).alias("tb"), F.lit(rank).alias("rank"), F.lit(off).alias("off"))
            for (c, b), ranks in wanted.items() for rank, off in ranks
        ])
        target_rows = placed.sparkSession.range(1).select(F.inline(targets))
        hits = running.join(
            target_rows,
            (running["c"] == target_rows["tc"]) & (running["b"] == target_rows["tb"])
            & (running["_start"] <= target_rows["off"]) & (target_rows["off"] < running["_end"]),
        ).select("c", "rank", "v")
        picked = {(r["c"], r["rank"]): r["v"] for r in hits.collect()}

    counts.unpersist()
    out = {}
    for c, name in enumerate(columns):
        if not plan[c]:
            out[name] = [None] * len(probs)
            continue
        values = []
        for pos, lo, hi in plan[c]:
            vlo, vhi = picked[(c, lo)], picked[(c, hi)]
            values.append(vlo if vlo == vhi else (hi - pos) * vlo + (pos - lo) * vhi)
        out[name] = values
    return out
