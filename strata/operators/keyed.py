"""Keyed row operators: newest row per key, multiset difference, duplicate detection.

These are written as aggregations rather than windows wherever possible: an
aggregation combines partially on the map side before its shuffle, so a key that holds
a large share of all rows collapses to one row per map task instead of piling into a
single reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, tie_breakers: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value, NULL orders last.

    Ties on ``order`` are broken by the largest ``tie_breakers`` values, so the pick is
    deterministic.  Implemented as ``max(struct(order, tie_breakers...))`` per key: struct
    ordering puts NULL fields first, so any dated row beats an undated one.
    """
    payload = [order, *tie_breakers]
    picked = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload])



def expand_copies(df: DataFrame, copies: Column | str, block: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times (0 or less drops it).

    A row repeated many times is expanded in blocks of at most ``block`` copies, and the
    blocks of such rows are spread over the cluster before they are expanded, so a group of
    identical rows that holds a large share of the data is neither one huge array nor the
    output of a single task.
    """
    n = (F.col(copies) if isinstance(copies, str) else copies).cast("long")
    marked = df.withColumn("_n", F.greatest(n, F.lit(0))).filter(F.col("_n") > 0)
    few = marked.filter(F.col("_n") <= block).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int")))
    )
    many = (
        marked.filter(F.col("_n") > block)
        .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_n") - 1) / block).cast("long"))))
        .repartition(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.col("_blk")))
        .withColumn("_copy", F.explode(F.array_repeat(
            F.lit(1), F.least(F.lit(block).cast("long"), F.col("_n") - F.col("_blk") * block).cast("int")
        )))
        .drop("_blk")
    )
    return few.unionByName(many).drop("_n", "_copy")



def duplicate_rows(df: DataFrame, cols: Sequence[str], count_name: str = "copies", rows_per_task: int = 1_000_000) -> DataFrame:
    """Distinct rows of ``cols`` that occur at least twice, with their number of copies.

    Most rows are distinct and stay in memory until the end, so larger tables are dealt to more tasks.
    """
    dealt = df.repartition(max(1, ceil(df.count() / rows_per_task)), *cols)
    return dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) >= 2)
