"""Continuous silver cleaning of raw sale files as their folders arrive.

The raw schema is declared (all strings), so the stream never infers it.  Each micro-batch
applies the same cleaning rules as the batch silver job and appends to a Parquet sink
partitioned by purchase date; late rows land in the partition of their own purchase day.
The file sink and the checkpoint together make a restart neither lose nor repeat rows:
the source offsets and the sink's commit log are recovered from the checkpoint, and
readers of the sink only see files the commit log lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.plans import retail_model as m
from strata.sources.text_files import CSV_TEXT

SALES_RAW_SCHEMA = StructType([StructField(c, StringType()) for c in m.SALES_RAW_COLUMNS])


def raw_sales_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headed CSV sale files under ``landing_root``, at any depth, as a stream of all-string rows."""
    reader = (
        spark.readStream.schema(SALES_RAW_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .options(**CSV_TEXT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing_root)


def start_sales_silver_stream(spark: SparkSession, landing_root: str, silver_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start the cleaning stream and return its handle.

    With ``processing_time`` it keeps polling for new folders at that interval until
    stopped; otherwise it processes what has arrived and stops (``availableNow``).
    """
    cleaned = m.clean_sales(raw_sales_stream(spark, landing_root, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("purchase_date")
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(silver_path)


def run_sales_silver_stream(spark: SparkSession, landing_root: str, silver_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived, then stop (``availableNow``); restartable from ``checkpoint``."""
    query = start_sales_silver_stream(spark, landing_root, silver_path, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_daily_revenue_stream(spark: SparkSession, landing_root: str, totals_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Bring the daily sale totals up to date with every file that has arrived, then stop.

    The state holds one row per purchase day and has no watermark, so a late row corrects its own day whenever it
    arrives.  Each micro-batch writes all totals to a folder of its own, as one file that appears when it is
    complete: readers never see half a batch, and a batch repeated after a stop replaces its own folder.
    """
    totals = m.clean_sales(raw_sales_stream(spark, landing_root, max_files_per_trigger)).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{totals_path}/batch={number}")

    query = (
        totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(store).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_daily_revenue(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals after the latest complete micro-batch."""
    stored = spark.read.parquet(totals_path)
    latest = stored.agg(F.max("batch")).first()[0]
    return stored.filter(F.col("batch") == F.lit(latest)).drop("batch")
