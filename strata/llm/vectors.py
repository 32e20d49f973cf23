"""Shared parts of the vector searches: usable rows, blocks of queries against blocks of rows, best results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query long, id long, score double"


def usable_vectors(df: DataFrame, key: Column, vector: Column, allow_zero: bool = True) -> DataFrame:
    """Rows (id, vector) with double components, without those that no search can place.

    Left out are NULL keys, vectors that are NULL or empty or hold NULL or non-finite components, zero vectors
    unless allowed, and vectors whose length is not the most common one.  Rows that repeat an id with its vector
    count once, so they take no places from other results.
    """
    limit = F.lit(float("inf"))
    rows = df.select(key.cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    if not allow_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0)).dropDuplicates(["id", "vector"])


def without_spare_copies(rows: DataFrame, keep: int) -> DataFrame:
    """At most the ``keep`` smallest ids of each distinct vector: ties go to smaller ids, so no other can be found."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return rows.withColumn("place", place).where(F.col("place") <= keep).drop("place")


def search_blocks(rows: DataFrame, visits: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  row_block: int = 8192, visit_block: int = 2048, few_cells: bool = False) -> DataFrame:
    """Run ``search`` on rows and visiting queries that share a ``cell``, in blocks of bounded size.

    Both inputs have columns (cell, id, vector).  A crowded cell is dealt into blocks, and each block of its
    queries meets each block of its rows in a task of its own, so no task grows with the size of a cell.  With
    ``few_cells`` their sizes are broadcast, so that no row moves before it has its block.
    """
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    plan = blocks(rows, row_block, "row_blocks").join(blocks(visits, visit_block, "visit_blocks"), "cell").checkpoint()
    plan = F.broadcast(plan) if few_cells else plan

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        fresh = [F.col(c).alias(c) for c in ("cell", "id", "vector")]  # both sides may come from one table
        return df.join(plan, "cell").select(*fresh, mine, every)

    keys = ["cell", "row", "visit"]
    left, right = dealt(rows, "row", "visit"), dealt(visits, "visit", "row")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)


def best_results(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` best of each query; ties go to the smaller id."""
    order = F.desc("score") if largest else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(order, "id"))
    return (
        found.dropDuplicates(["query", "id"]).withColumn("rank", rank).where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
    )


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["vector"].to_numpy()).astype(np.float64)
