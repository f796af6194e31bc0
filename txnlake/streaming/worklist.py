"""The analysts' worklist: fraud alerts that no review has closed yet.

One stream opens alerts, another closes them. Each appends to a set of its own under
one folder, so it does not matter which comes first or how long the other takes, and
a closed alert stays closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions import scoring as S
from txnlake.session import read_if_present
from txnlake.streaming.gold import first_arrivals_stream
from txnlake.streaming.start import start

OPENED_SCHEMA = (
    "event_id string, seq bigint, user_id string, amount double, velocity bigint, fraud_score double, "
    "alerted_at timestamp, batch bigint"
)


def start_opening_alerts(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    alert_threshold: float = S.ALERT_THRESHOLD, velocity_threshold: int = S.VELOCITY_THRESHOLD, **velocity: float,
) -> StreamingQuery:
    """Open an alert for each payment whose first valid record scores high; later
    copies open none."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_at = last_at").select("event_id", "first.*").where(F.col("fraud_score") >= F.lit(alert_threshold))
        opened = new.select(
            "event_id", "seq", "user_id", "amount", "velocity", "fraud_score",
            F.col("broker_ts").alias("alerted_at"), F.lit(batch_id).cast("long").alias("batch"),
        )
        opened.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/opened")

    first = first_arrivals_stream(raw, velocity_threshold, **velocity)
    writer = first.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return start(raw.sparkSession, writer, available_now)


def start_closing_alerts(reviews: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Close the alert of every reviewed payment (``event_id``, ``outcome``). A
    review without an outcome is no decision."""
    decided = reviews.where("event_id is not null and outcome is not null").select("event_id")
    writer = decided.writeStream.format("parquet").option("path", f"{out_dir}/closed").option("checkpointLocation", checkpoint_dir)
    return start(reviews.sparkSession, writer, available_now)


def read_open_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The worklist as of the last finished micro-batches."""
    opened = read_if_present(spark, f"{out_dir}/opened", OPENED_SCHEMA).drop("batch")
    return opened.join(read_if_present(spark, f"{out_dir}/closed", "event_id string"), "event_id", "left_anti")
