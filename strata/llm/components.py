"""Connected components of a link table, computed without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b: neighbours are re-linked to the smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    around = both.join(least, "a")
    if large:
        moved = around.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b): the smallest node reachable from it.

    Alternates large-star and small-star steps until the links no longer change; each step aggregates and
    joins by node, and its result is checkpointed.  Links with a NULL end and links of a node to itself
    are ignored; nodes without any other link do not appear.
    """
    current = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    mark = None
    while True:
        now = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == mark or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", F.col("b").alias("component")).distinct())
        mark = now
        current = _star(_star(current, large=True), large=False).checkpoint()
