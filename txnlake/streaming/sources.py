"""Streaming sources for the payment topic and other feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed schema of raw topic records: arrival number, key, payload, arrival time.
RAW_SCHEMA = "seq bigint, msg_key string, value binary, broker_ts timestamp"


def raw_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw records replayed from Parquet files of ``(seq, msg_key, value,
    broker_ts)``; files are taken oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select("seq", "value", "broker_ts")


def kafka_seq(partition: Column, offset: Column, arrival: Column) -> Column:
    """One number per record that follows arrival time across partitions.

    Milliseconds come first, then the last 11 bits of the offset, then the partition
    (up to 1,023). It is unique unless one partition takes over 2,048 records in a
    millisecond."""
    within = F.shiftleft(offset.bitwiseAND(F.lit(2_047)), 10).bitwiseOR(partition.cast("bigint"))
    return F.shiftleft(F.unix_millis(arrival), 21).bitwiseOR(within)


def raw_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Raw records from a Kafka topic, earliest offsets first. The arrival
    number starts with the record's time, so of two copies on different partitions the
    earlier one is the first; for that, the topic should stamp records when they are
    appended (``message.timestamp.type=LogAppendTime``). Needs the Kafka connector on the
    classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        kafka_seq(F.col("partition"), F.col("offset"), F.col("timestamp")).alias("seq"), "value", F.col("timestamp").alias("broker_ts")
    )


def table_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Any Parquet feed (offset scrapes, scoring requests) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
