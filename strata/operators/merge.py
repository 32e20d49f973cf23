"""Upsert of a keyed source into a keyed target, as a join that yields a new snapshot.

Parquet tables have no in-place MERGE, so the upsert is one full outer join on the key
with presence flags.  The result is written as a new snapshot by the caller; the data
being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    now: datetime,
    created: str = "created_at",
    updated: str = "updated_at",
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    * matched key: every source value is taken, NULLs included; ``created`` is kept and
      ``updated`` becomes ``now``;
    * new key: inserted with ``created`` = ``updated`` = ``now``;
    * target-only key: unchanged.
    """
    stamp = F.lit(now).cast("timestamp")
    t = target.select(key, *columns, created, updated).withColumn("_in_target", F.lit(True))
    s = source.select(key, *columns).withColumn("_in_source", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), on=key, how="full_outer")
    in_source = F.coalesce(F.col("s._in_source"), F.lit(False))
    in_target = F.coalesce(F.col("t._in_target"), F.lit(False))
    out = [F.col(key)]
    for c in columns:
        out.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(in_target, F.col(f"t.{created}")).otherwise(stamp).alias(created))
    out.append(F.when(in_source, stamp).otherwise(F.col(f"t.{updated}")).alias(updated))
    return joined.select(*out)
