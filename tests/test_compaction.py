"""Merging the small files of a partitioned table."""

from datetime import date

from pyspark.sql import functions as F

from strata.operators.compaction import compact_table, plan_merges, table_files
from strata.plans.lake import register_partitioned_table


def test_small_files_are_packed_and_large_ones_stay_whole(spark):
    sizes = {1: [10, 20, 30], 2: [60, 70], 3: [100], 4: [90, 40, 40, 40, 30], 5: [90, 20], 6: [30, 20, 60]}
    files = spark.createDataFrame([(p, f"{p}-{i}", b, 1) for p, s in sizes.items() for i, b in enumerate(s)],
                                  "part int, file string, bytes long, rows long")
    new = {r.file: r.new_file for r in plan_merges(files, "part", 100).collect()}
    packs = sorted(sorted(f for f in new if new[f] == n) for n in set(new.values()))
    assert packs == [["1-0", "1-1", "1-2"], ["4-0"], ["4-1", "4-2", "4-3"], ["4-4"], ["6-0", "6-1"], ["6-2"]]
    assert sorted(set(new.values())) == list(range(6))


def test_merged_table_keeps_its_rows_and_untouched_files(spark, tmp_path):
    # Day 1 gets twelve loads, day 2 one, day 3 two of which each is large.
    loads = [(1, 40)] * 12 + [(2, 40)] + [(3, 40_000)] * 2
    for i, (day, rows) in enumerate(loads):
        (spark.range(rows).select(F.lit(date(2024, 1, day)).alias("day"), F.xxhash64("id", F.lit(i % 3)).alias("value"))
         .coalesce(1).write.mode("append").partitionBy("day").parquet(str(tmp_path / "table")))
    register_partitioned_table(spark, "loads_to_merge", str(tmp_path / "table"), "value long, day date", "day")

    def files():
        return {r.file: (r.day.day, r.bytes) for r in table_files(spark, "loads_to_merge", "day").collect()}

    def rows():
        return sorted(map(tuple, spark.table("loads_to_merge").collect()))

    old_files, old_rows, target = files(), rows(), 3000
    report = compact_table(spark, "loads_to_merge", "day", str(tmp_path / "merged"), target)
    new_files = files()
    assert rows() == old_rows
    counts = {r.day.day: (r.rows, r.files_before, r.files_after) for r in report.collect()}
    assert counts[2] == (40, 1, 1) and counts[3] == (80_000, 2, 2)
    assert counts[1][:2] == (480, 12) and counts[1][2] < 12
    day1 = [size for day, size in new_files.values() if day == 1]
    assert sum(size < target / 2 for size in day1) <= 1
    assert {f for f, (day, _) in old_files.items() if day > 1} <= set(new_files)
    compact_table(spark, "loads_to_merge", "day", str(tmp_path / "merged"), target)
    assert files() == new_files
    spark.sql("DROP TABLE loads_to_merge")
