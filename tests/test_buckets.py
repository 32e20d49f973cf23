"""Upserts that rewrite only the buckets they reach, against an upsert of the whole table."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from strata.operators.buckets import Merge, current_version, hashed, merge_into_buckets, read_buckets
from strata.operators.merge import upsert
from strata.plans import gold_updates

SCHEMA = "id long, name string, created_at timestamp, updated_at timestamp"
DAYS = [datetime(2024, 1, d, tzinfo=timezone.utc) for d in range(1, 5)]


def files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(f"{root}/rows") for f in names if f.endswith(".parquet")}


def test_merges_equal_a_whole_upsert_and_leave_other_files_alone(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_buckets(spark, root, SCHEMA).count() == 0
    whole = spark.createDataFrame([], SCHEMA)
    def tens(key):
        return F.floor(key / 10).cast("int")

    changes = [[(i, f"n{i}") for i in range(100)], [(3, "new"), (4, None), (250, "far")], [], [(99, "last")]]
    done = []
    for day, rows in zip(DAYS, changes):
        source = spark.createDataFrame(rows, "id long, name string")
        before = files(root)
        done.append(merge_into_buckets(spark, root, source, SCHEMA, "id", ["name"], day, tens))
        assert before.items() <= files(root).items()
        whole = upsert(whole, source, "id", ["name"], day).checkpoint()
        assert sorted(map(tuple, read_buckets(spark, root, SCHEMA).collect())) == sorted(map(tuple, whole.collect()))
    assert done == [Merge(1, 10, 0), Merge(2, 2, 9), Merge(2, 0, 11), Merge(3, 1, 10)]
    assert read_buckets(spark, root, SCHEMA, only=[25]).first().name == "far"


def test_a_stopped_or_overtaken_merge_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([(i, "a") for i in range(50)], "id long, name string")
    merge_into_buckets(spark, root, first, SCHEMA, "id", ["name"], DAYS[0], hashed(4))
    version, folders = current_version(spark, root)
    assert version == 1 and len(folders) == 4
    failing = first.select("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise("b").alias("name"))
    with pytest.raises(Exception, match="stop"):
        merge_into_buckets(spark, root, failing, SCHEMA, "id", ["name"], DAYS[1], hashed(4))
    os.makedirs(f"{root}/versions/version=2")  # another merge has begun to publish
    with pytest.raises(Exception, match="(?i)already exists"):
        merge_into_buckets(spark, root, first, SCHEMA, "id", ["name"], DAYS[1], hashed(4))
    assert current_version(spark, root) == (version, folders)
    assert {r.name for r in read_buckets(spark, root, SCHEMA).collect()} == {"a"}


def test_gold_from_daily_changes(spark, sf001):
    assert assert_matches(gold_updates.gold_daily_upserts(spark, sf001), sf001, gold_updates.GOLD_DAILY_UPSERTS_SQL) > 100
