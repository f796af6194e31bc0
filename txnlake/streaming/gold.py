"""Streaming Gold: country metrics and hourly alert counts from the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions import scoring as S
from txnlake.session import read_if_present
from txnlake.streaming.ingest import PAYMENT_SCHEMA, enrich_scored, scored_stream
from txnlake.streaming.start import start

VELOCITY_SCHEMA = "seq bigint, user_id string, event_time timestamp, velocity bigint"


def start_velocity_stream(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, **velocity: float
) -> StreamingQuery:
    """Velocity of every valid record, appended exactly once to Parquet.
    ``velocity`` takes the settings of :func:`velocity_stream`."""
    scored = scored_stream(raw, f"{VELOCITY_SCHEMA}, status string", **velocity)
    rows = scored.filter(F.col("status") == "valid").drop("status", "processed_at")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", out_dir)
    return start(raw.sparkSession, writer.outputMode("append"), available_now)


def first_arrivals_stream(raw: DataFrame, velocity_threshold: int = S.VELOCITY_THRESHOLD, **velocity: float) -> DataFrame:
    """The first arrival of each valid event id, scored with streaming velocity.

    The smallest ``seq`` decides, also between copies in one micro-batch. An id
    comes out again with every later copy; ``first_at`` and ``last_at``, the times
    of the micro-batches that it was in, are equal only the first time."""
    enriched = enrich_scored(scored_stream(raw, PAYMENT_SCHEMA, **velocity), velocity_threshold)
    return enriched.groupBy("event_id").agg(
        F.min_by(F.struct("seq", "user_id", "country", "amount", "velocity", "fraud_score", "broker_ts"), "seq").alias("first"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )


def _add_metrics(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("first_at = last_at").select("first.*")
        sums = new.groupBy("country").agg(
            F.sum("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("fraud_score").alias("score_sum"),
            F.count("fraud_score").alias("scored"),
            F.count_if(F.col("amount") >= F.lit(S.HIGH_VALUE_CUTOFF)).alias("high_value_count"),
        )
        numbered = sums.withColumn("batch", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    return write


def start_country_metrics_stream(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    velocity_threshold: int = S.VELOCITY_THRESHOLD, **velocity: float,
) -> StreamingQuery:
    """Add each micro-batch's new events to the Gold sums at ``out_dir``, each
    event id counted once. Nothing that readers use is ever replaced, except by
    the same micro-batch when it is replayed."""
    writer = (
        first_arrivals_stream(raw, velocity_threshold, **velocity)
        .writeStream.outputMode("update")
        .foreachBatch(_add_metrics(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(raw.sparkSession, writer, available_now)


SUMS_SCHEMA = (
    "country string, total_amount double, transaction_count bigint, score_sum double, scored bigint, "
    "high_value_count bigint, batch bigint"
)


def read_country_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Gold country metrics as of the last finished micro-batch."""
    return read_if_present(spark, out_dir, SUMS_SCHEMA).groupBy("country").agg(
        F.sum("total_amount").alias("total_amount"),
        F.sum("transaction_count").alias("transaction_count"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_risk_score"),
        F.sum("high_value_count").alias("high_value_count"),
    )


HOURLY_SCHEMA = "window_start timestamp, country string, late boolean, alerts bigint, batch bigint"
SEEN_SCHEMA = "newest timestamp, batch bigint"


def _add_hourly_alerts(path: str, delay: str, alert_threshold: float, velocity_threshold: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_if_present(spark, f"{path}/seen", SEEN_SCHEMA)
        before = seen.where(F.col("batch") == batch_id - 1).agg(F.max("newest").alias("before"))
        batch = batch.persist()
        try:
            # A payment dated ahead of its arrival does not close hours early.
            newest = batch.agg(F.max(F.least("event_time", "broker_ts")).alias("newest")).crossJoin(before)
            newest = newest.select(F.greatest("newest", "before").alias("newest"))
            hour = F.date_trunc("hour", "event_time").alias("window_start")
            alerts = enrich_scored(batch, velocity_threshold).filter(F.col("fraud_score") >= F.lit(alert_threshold))
            counts = alerts.groupBy(hour, "country").agg(F.count(F.lit(1)).alias("alerts")).join(F.broadcast(before))
            late = F.coalesce(F.col("window_start") + F.expr("interval 1 hour") <= F.col("before") - F.expr(f"interval {delay}"), F.lit(False))
            for rows, name in ((counts.select("window_start", "country", late.alias("late"), "alerts"), "alerts"), (newest, "seen")):
                numbered = rows.withColumn("batch", F.lit(batch_id).cast("long"))
                numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/{name}")
        finally:
            batch.unpersist()

    return write


def start_hourly_alerts_stream(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, watermark: str = "1 hour", available_now: bool = True,
    alert_threshold: float = S.ALERT_THRESHOLD, velocity_threshold: int = S.VELOCITY_THRESHOLD, **velocity: float,
) -> StreamingQuery:
    """Count fraud alerts per country and event-time hour. An hour closes once
    payments have been seen that are ``watermark`` past its end; alerts that come
    after that are counted apart and never lost."""
    writer = (
        scored_stream(raw, PAYMENT_SCHEMA, **velocity)
        .writeStream.foreachBatch(_add_hourly_alerts(out_dir, watermark, alert_threshold, velocity_threshold))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(raw.sparkSession, writer, available_now)


def read_hourly_alerts(spark: SparkSession, out_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Alerts per hour and country as of the last finished micro-batch: those in
    time, those that came after the hour had closed, and whether it has."""
    newest = read_if_present(spark, f"{out_dir}/seen", SEEN_SCHEMA).agg(F.max("newest").alias("newest"))
    counts = read_if_present(spark, f"{out_dir}/alerts", HOURLY_SCHEMA).groupBy("window_start", "country").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("alerts"))), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("alerts"))), F.lit(0)).alias("late_alerts"),
    )
    end = F.col("window_start") + F.expr("interval 1 hour")
    return counts.join(F.broadcast(newest)).select(
        "window_start", end.alias("window_end"), "country", "alerts", "late_alerts",
        (end <= F.col("newest") - F.expr(f"interval {watermark}")).alias("closed"),
    )
