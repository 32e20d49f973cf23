"""Merges the small files that frequent loads leave in a partitioned table, and leaves all other partitions alone.

The rows of a partition with too many small files are written to a new folder, and the catalog then points the partition
at it.  A reader sees either the old files of a partition or the new ones.  The old files stay where they are for readers
that have begun; remove them when none is left.  Loads and compactions of one partition must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

TARGET_BYTES = 128 << 20


def table_files(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """Every file of a table that holds rows: its partition, path, size and number of rows.  Reads no column."""
    files = spark.table(table).select(partition, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return files.groupBy(partition, "file", "bytes").agg(F.count("*").alias("rows"))


def plan_merges(files: DataFrame, partition: str, target_bytes: int) -> DataFrame:
    """The files of the partitions that need merging, with the number of the new file that takes each one's rows.

    A partition needs it if all its files fit into one, or if two are smaller than half the target.  Small files are
    packed in order of their paths; each pack but the last reaches half the target.  Large files keep a file of their own.
    New files are numbered from 0 through the whole table.
    """
    whole, small = Window.partitionBy(partition), F.col("bytes") < target_bytes / 2
    sized = files.withColumns({"small": small, "total": F.sum("bytes").over(whole), "files": F.count("*").over(whole),
                               "small_files": F.count_if(small).over(whole)})
    crowded = sized.where(F.col("files") > 1).where((F.col("total") < target_bytes) | (F.col("small_files") > 1))
    before = Window.partitionBy(partition, "small").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    pack = F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / target_bytes)
    one = F.col("total") < target_bytes
    packed = crowded.withColumns({"pack": F.when(one, 0).when(F.col("small"), pack), "alone": F.when(~one & ~F.col("small"), F.col("file"))})
    packed = packed.withColumn("place", F.dense_rank().over(whole.orderBy("pack", "alone")) - 1)
    # One row for each partition: the numbers that its new files start from.
    earlier = Window.orderBy(partition).rowsBetween(Window.unboundedPreceding, -1)
    starts = packed.groupBy(partition).agg((F.max("place") + 1).alias("new_files")).select(
        partition, F.coalesce(F.sum("new_files").over(earlier), F.lit(0)).alias("start"))
    return packed.join(starts, partition).select(partition, "file", (F.col("start") + F.col("place")).cast("int").alias("new_file"))


def compact_table(spark: SparkSession, table: str, partition: str, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files; per partition its ``rows``, ``files_before`` and ``files_after``.

    ``table`` is a Parquet table in the catalog with one partition column of dates or numbers, never NULL.  New files go
    into fresh folders under ``root``.  Merged files can be smaller than their parts together, so merging goes on until no
    partition needs it; a further run then changes nothing.
    """
    before = table_files(spark, table, partition).checkpoint()
    files = before
    while True:
        merges = plan_merges(files, partition, target_bytes).checkpoint()
        crowded = [r[0] for r in merges.select(partition).distinct().collect()]
        if not crowded:
            break
        new_files = merges.agg(F.max("new_file")).first()[0] + 1
        folder = f"{root.rstrip('/')}/compacted-{uuid.uuid4().hex}"
        rows = spark.table(table).where(F.col(partition).isin(crowded)).withColumn("_file", F.col("_metadata.file_path"))
        targets = broadcast_if_small(merges.select(F.col("file").alias("_file"), F.col("new_file").alias("_new_file")))
        # One task writes each new file.
        (rows.join(targets, "_file").repartitionById(new_files, F.col("_new_file")).drop("_file", "_new_file")
         .write.partitionBy(partition).parquet(folder))
        for value in crowded:
            spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = '{value}') SET LOCATION '{folder}/{partition}={value}'")
        spark.catalog.refreshTable(table)
        files = table_files(spark, table, partition).checkpoint()

    def count(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy(partition).agg(F.sum("rows").alias("rows"), F.count("*").cast("int").alias(name))

    return count(before, "files_before").drop("rows").join(count(files, "files_after"), partition).select(
        partition, "rows", "files_before", "files_after")
