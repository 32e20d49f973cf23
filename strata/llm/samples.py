"""Bounded, reproducible samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def _share(counts: DataFrame, per_label: int, max_labels: int) -> tuple[Column, int]:
    """Hash steps below which a row of its label is taken, and a limit on all taken rows."""
    found = counts.where(F.col("label").isNotNull()).orderBy(F.desc("rows"), "label").limit(max_labels).collect()
    share = F.lit(0)
    for row in found:
        part = min(STEPS, int(STEPS * per_label / row["rows"]) + 1)
        share = F.when(F.col("label") == F.lit(row["label"]), F.lit(part)).otherwise(share)
    return share, 2 * per_label * len(found)


def labelled_sample(df: DataFrame, text: Column, label: Column, per_label: int, max_chars: int,
                    max_labels: int = 200, seed: int = 7) -> list[tuple[str, object]]:
    """About ``per_label`` distinct texts of each label, as (text, label) pairs in a fixed order.

    The choice is a hash of the text, so it does not depend on partitioning, and copies of one text
    count once however many there are.  Texts that are NULL, empty or longer than ``max_chars`` and rows
    without a label are no examples.  The result never exceeds ``2 * per_label`` texts for each of the
    ``max_labels`` most frequent labels, so what reaches the driver is bounded by the parameters.
    """
    rows = df.select(text.alias("text"), label.alias("label")).where(
        F.col("label").isNotNull() & F.length("text").between(1, max_chars)
    ).withColumn("pick", F.xxhash64("text", F.lit(seed)))
    counts = rows.groupBy("label").agg(F.approx_count_distinct("pick").alias("rows"))
    share, limit = _share(counts, per_label, max_labels)
    if not limit:
        return []
    chosen = (
        rows.where(F.pmod("pick", F.lit(STEPS)) < share)
        .dropDuplicates(["pick", "label"])
        .limit(limit)
        .collect()
    )
    return [(r["text"], r["label"]) for r in sorted(chosen, key=lambda r: (str(r["label"]), r["pick"]))]
