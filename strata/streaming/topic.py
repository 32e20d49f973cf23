"""Decoding of binary key/value records from a message topic into text.

Production reads a Kafka topic (``read_topic``); the decoding itself is stateless and
identical for any source of ``key``/``value`` binary columns.  The sink is checkpointed so a
restarted job resumes exactly after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RECORD_SCHEMA = StructType([StructField("key", BinaryType()), StructField("value", BinaryType())])


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Binary key/value records delivered as Parquet files, as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode(records: DataFrame) -> DataFrame:
    """UTF-8 text of the binary key and value."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def run_decoder(records: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Decode everything available into a Parquet sink, then stop; restartable from ``checkpoint``."""
    query = (
        decode(records).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
