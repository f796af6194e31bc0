"""Streaming ingest: decode, validate, score by velocity, and land enriched
events, fraud alerts and dead letters.

One checkpointed query. Velocity state lives in the query's state store; the
three outputs are written by ``foreachBatch``, each micro-batch into its own
``batch=<id>`` partitions with dynamic overwrite, so a replayed batch
replaces its earlier attempt instead of adding to it. A failed write fails
the micro-batch, which is replayed on restart.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions import scoring as S
from txnlake.functions.timeparse import date_parts, utc_date
from txnlake.plans import ingest as I
from txnlake.session import read_if_present
from txnlake.streaming.start import start
from txnlake.streaming.velocity import velocity_stream

STREAM_SCHEMA = (
    "seq bigint, status string, reasons array<string>, value binary, broker_ts timestamp, "
    "event_id string, user_id string, amount double, device_type string, country string, "
    "timestamp string, event_time timestamp, velocity bigint"
)
# The same without what only dead letters need.
PAYMENT_SCHEMA = STREAM_SCHEMA.replace("reasons array<string>, value binary, ", "")
ENRICHED_JSON_SCHEMA = (
    "seq bigint, event_id string, user_id string, amount double, device_type string, "
    "country string, timestamp string, event_time timestamp, velocity bigint, "
    "fraud_score double, fraud_reason string, processed_at timestamp, risk_score double, "
    "risk_label string, is_high_value boolean, year string, month string, day string, batch bigint"
)
DEAD_LETTER_SCHEMA = "seq bigint, status string, payload binary, reasons array<string>, batch bigint"


def scored_stream(raw: DataFrame, schema: str = STREAM_SCHEMA, **velocity: float) -> DataFrame:
    """Every raw record with status, reasons and, for valid ones, velocity;
    ``velocity`` takes the settings of :func:`velocity_stream`. Only rejected
    records keep their payload. Each column of ``schema`` is carried past the
    velocity state, which takes time, so ask for no more than needed.

    ``processed_at`` is the micro-batch's own time, which the checkpoint
    records: a replay on a later day gets the same one, and so the same folder."""
    validated = I.with_event_time(I.validate(raw)).withColumn("value", F.when(F.col("status") != "valid", F.col("value")))
    scored = velocity_stream(validated, schema, **velocity)
    return scored.withColumn("processed_at", F.current_timestamp())


def enrich_scored(rows: DataFrame, velocity_threshold: int = S.VELOCITY_THRESHOLD, window_us: int = I.WINDOW_US) -> DataFrame:
    """Valid rows of :func:`scored_stream` with the rule score and risk fields."""
    score, reason = S.rule_fraud_score(F.col("amount"), F.col("velocity"), velocity_threshold, window_us / 60_000_000)
    return rows.filter(F.col("status") == "valid").select(
        "seq", "event_id", "user_id", "amount", "device_type", "country", "timestamp", "event_time",
        "velocity",
        "broker_ts",
        score.alias("fraud_score"),
        reason.alias("fraud_reason"),
        "processed_at",
        score.alias("risk_score"),
        S.risk_label(score).alias("risk_label"),
        S.high_value(F.col("amount")).alias("is_high_value"),
    )


def _write_json(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.hint("rebalance", *partitions).write.mode("overwrite")  # few files, whatever the number of tasks
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .json(path)
    )


SCORE_BOUNDS = ("0.1", "0.2", "0.3", "0.5", "0.7", "0.8", "0.9", "1.0")
VELOCITY_BOUNDS = ("1", "2", "3", "5", "10", "20")


def health_counts(batch: DataFrame, velocity_threshold: int, alert_threshold: float) -> DataFrame:
    """Counts of a micro-batch's records by outcome, country, device, and score
    and velocity up to each bound, as (metric, label, events).

    Records that are alike in all of these are counted first. Only those few counts
    are spread over the metrics."""
    score, _ = S.rule_fraud_score(F.col("amount"), F.col("velocity"), velocity_threshold)
    valid = F.col("status") == "valid"

    def bounds_passed(value, bounds):
        return sum((value > float(b)).cast("int") for b in bounds)

    alike = batch.groupBy(
        "status", "country", "device_type", (score >= alert_threshold).alias("alert"),
        bounds_passed(score, SCORE_BOUNDS).alias("scores"), bounds_passed(F.col("velocity"), VELOCITY_BOUNDS).alias("velocities"),
    ).agg(F.count(F.lit(1)).alias("events"))

    def count(metric: str, label, when=None):
        entry = F.struct(F.lit(metric).alias("metric"), label.alias("label"))
        return entry if when is None else F.when(when, entry)

    entries = [
        count("records", F.lit("all")),
        count("processed", F.lit("success"), valid),
        count("failed", F.col("status"), ~valid),
        count("fraud_alert", F.lit("all"), valid & F.col("alert")),
        *(count(c, F.col(c), valid) for c in ("country", "device_type")),
        *(count("fraud_score", F.lit(b), valid & (F.col("scores") <= i)) for i, b in enumerate(SCORE_BOUNDS)),
        *(count("velocity", F.lit(b), valid & (F.col("velocities") <= i)) for i, b in enumerate(VELOCITY_BOUNDS)),
    ]
    counted = alike.select("events", F.explode(F.array_compact(F.array(*entries))).alias("e"))
    return counted.groupBy("e.metric", "e.label").agg(F.sum("events").alias("events"))


def write_ingest_batch(
    batch: DataFrame, batch_id: int, out_dir: str, partition_time: str = "processing",
    alert_threshold: float = S.ALERT_THRESHOLD, velocity_threshold: int = S.VELOCITY_THRESHOLD,
    window_us: int = I.WINDOW_US,
) -> None:
    """Write one micro-batch to ``enriched``, ``fraud_alerts`` and ``dlq``, its
    counts to ``health``, and its duration and lag to ``timing``."""
    batch, began = batch.persist(), time.monotonic()
    number = F.lit(batch_id).cast("long").alias("batch")
    try:
        enriched = enrich_scored(batch, velocity_threshold, window_us).drop("broker_ts")
        stamp = {"processing": "processed_at", "event": "event_time"}[partition_time]
        year, month, day = date_parts(utc_date(F.col(stamp)))
        enriched = enriched.withColumns(
            {"year": year, "month": month, "day": day, "batch": F.lit(batch_id).cast("long")}
        ).persist()
        parts = ["year", "month", "day", "batch"]
        _write_json(enriched, f"{out_dir}/enriched", parts)
        _write_json(enriched.filter(F.col("fraud_score") >= F.lit(alert_threshold)), f"{out_dir}/fraud_alerts", parts)
        dead = batch.filter(F.col("status") != "valid").select(
            "seq", "status", F.col("value").alias("payload"), "reasons", F.lit(batch_id).cast("long").alias("batch")
        )
        _write_json(dead, f"{out_dir}/dlq", ["batch"])
        enriched.unpersist()
        _write_json(health_counts(batch, velocity_threshold, alert_threshold).select("*", number), f"{out_dir}/health", ["batch"])
        lag = F.max(F.unix_micros("processed_at")) - F.max(F.unix_micros("broker_ts"))
        timing = batch.agg((lag / 1e6).alias("lag_seconds"), F.lit(time.monotonic() - began).alias("seconds"))
        _write_json(timing.select("*", number), f"{out_dir}/timing", ["batch"])
    finally:
        batch.unpersist()


def start_stream_ingest(
    raw: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    partition_time: str = "processing",
    alert_threshold: float = S.ALERT_THRESHOLD,
    velocity_threshold: int = S.VELOCITY_THRESHOLD,
    **velocity: float,
) -> StreamingQuery:
    """Start the ingest query over a raw record stream."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_ingest_batch(df, batch_id, out_dir, partition_time, alert_threshold, velocity_threshold, velocity.get("window_us", I.WINDOW_US))

    writer = (
        scored_stream(raw, **velocity)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(raw.sparkSession, writer, available_now)


def read_ingest_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of all micro-batches so far, as (metric, label, events)."""
    counts = read_if_present(spark, f"{out_dir}/health", "metric string, label string, events bigint, batch bigint", "json")
    return counts.groupBy("metric", "label").agg(F.sum("events").alias("events"))


def read_ingest_outcome(spark: SparkSession, out_dir: str, alert_threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """One row per landed record: enriched or dead_letter, with its status and,
    for enriched rows, ids, velocity, score and alert flag."""
    enriched = spark.read.schema(ENRICHED_JSON_SCHEMA).json(f"{out_dir}/enriched").select(
        "seq",
        F.lit("enriched").alias("outcome"),
        F.lit("valid").alias("status"),
        "event_id",
        "user_id",
        "velocity",
        "fraud_score",
        (F.col("fraud_score") >= F.lit(alert_threshold)).alias("is_alert"),
    )
    dead = spark.read.schema(DEAD_LETTER_SCHEMA).json(f"{out_dir}/dlq").select(
        "seq",
        F.lit("dead_letter").alias("outcome"),
        "status",
        F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("long").alias("velocity"),
        F.lit(None).cast("double").alias("fraud_score"),
        F.lit(False).alias("is_alert"),
    )
    return enriched.unionByName(dead)
