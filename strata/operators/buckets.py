"""A keyed table in buckets, of which an upsert rewrites only those that hold its keys.

A version of the table is a list of one folder for each bucket.  A merge reads and writes the buckets that its source
reaches and then publishes a new list, in which all other buckets keep their folders.  Readers take the newest list, so
they see all of a merge or nothing of it, and a merge that stops halfway leaves no trace in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert

VERSION = "bucket int, folder string, version long"


def hashed(buckets: int) -> Callable[[Column], Column]:
    """Deals keys evenly into a number of buckets."""
    return lambda key: F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Merge:
    """What a merge did: the version it published, and how many buckets it wrote and left alone."""

    version: int
    written: int
    kept: int


def current_version(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """Number of the newest version and the folder of each bucket; version 0 has none."""
    try:
        versions = spark.read.schema(VERSION).option("basePath", f"{root}/versions").parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0] or 0
    return newest, {r["bucket"]: r["folder"] for r in versions.where(F.col("version") == newest).collect()}


def read_buckets(spark: SparkSession, root: str, schema: str, only: Sequence[int] | None = None) -> DataFrame:
    """Rows of the newest version, or of some of its buckets."""
    _, folders = current_version(spark, root)
    paths = [folder for bucket, folder in sorted(folders.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_buckets(spark: SparkSession, root: str, source: DataFrame, schema: str, key: str, columns: Sequence[str],
                       now: datetime, bucket: Callable[[Column], Column]) -> Merge:
    """Upsert ``source`` by ``key``, as ``strata.operators.merge.upsert`` does, into the table at ``root``.

    ``schema`` is the table's, with the columns ``created_at`` and ``updated_at``; keys of ``source`` are unique and not
    NULL.  ``bucket`` must stay the same for one table.  If two merges run at once, one publishes and the other fails.
    """
    staged = source.checkpoint()
    touched = [r[0] for r in staged.select(bucket(F.col(key))).distinct().collect()]
    version, folders = current_version(spark, root)
    if not touched:
        return Merge(version, 0, len(folders))
    old = [folders[b] for b in touched if b in folders]
    target = spark.read.schema(schema).parquet(*old) if old else spark.createDataFrame([], schema)
    merged = upsert(target, staged, key, columns, now).withColumn("bucket", bucket(F.col(key)))
    run = f"{root}/rows/{uuid.uuid4().hex}"
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(run)
    kept = {b: folder for b, folder in folders.items() if b not in touched}
    rows = [(b, folder) for b, folder in {**kept, **{b: f"{run}/bucket={b}" for b in touched}}.items()]
    # One task writes the list, and its only file appears when the write is complete.
    spark.createDataFrame(rows, "bucket int, folder string").coalesce(1).write.mode("error").parquet(f"{root}/versions/version={version + 1}")
    return Merge(version + 1, len(touched), len(kept))
