"""Repairs after the fact: readmit records that were rejected for a full country
name, and correct live scores that missed late events.

Both add to sets that earlier runs may have filled, and land nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import json_rules as J
from txnlake.functions import scoring as S
from txnlake.functions.timeparse import micros
from txnlake.operators.velocity import overtaken_count
from txnlake.plans import ingest as I
from txnlake.session import new_run_dir, read_if_present


def append_new(rows: DataFrame, path: str, key: str = "seq") -> None:
    """Append to the set at ``path`` the rows whose ``key`` it does not hold yet."""
    landed = read_if_present(rows.sparkSession, path, rows.schema)
    rows.join(landed.select(key), key, "left_anti").write.mode("append").parquet(path)


def readmitted(raw: DataFrame) -> DataFrame:
    """Records whose only fault is a country of more than three characters,
    scored as if it had never been one: velocity counts them and the valid
    records together."""
    scored = I.with_velocity(I.valid_events(raw, country_max=None))
    score, _ = S.rule_fraud_score(F.col("amount"), F.col("velocity"))
    return scored.filter(F.length("country") > J.COUNTRY_MAX_CHARS).select(
        "seq", "event_id", "user_id", "amount", "country", "velocity", score.alias("fraud_score"),
        (score >= F.lit(S.ALERT_THRESHOLD)).alias("is_alert"),
    )


def remaining_dead_letters(raw: DataFrame) -> DataFrame:
    """Records that stay rejected, with payload and reasons."""
    rejected = I.validate(raw, country_max=None).filter(F.col("status") != "valid")
    return rejected.select("seq", "status", F.col("value").alias("payload"), "reasons")


def redrive_dead_letters(raw: DataFrame, out_dir: str) -> DataFrame:
    """Add readmitted records to ``enriched``, their alerts to ``fraud_alerts``
    and the rest of the rejected ones to ``dead_letters`` under ``out_dir``.
    Returns the readmitted records."""
    spark, enriched = raw.sparkSession, f"{out_dir}/enriched"
    append_new(readmitted(raw), enriched)
    landed = spark.read.parquet(enriched)
    append_new(landed.filter("is_alert"), f"{out_dir}/fraud_alerts")
    append_new(remaining_dead_letters(raw), f"{out_dir}/dead_letters")
    return landed


def late_score_corrections(raw: DataFrame) -> DataFrame:
    """Valid records whose velocity rises once late events are counted.

    The live velocity lacks exactly the older events of the same window that
    arrived afterwards; the final one has them."""
    valid = I.with_velocity(I.valid_events(raw)).select(
        "seq", "event_id", "user_id", "amount", "velocity", micros(F.col("event_time")).alias("_us")
    )
    late = overtaken_count(valid, "user_id", "_us", "seq", I.WINDOW_US)
    live = F.col("velocity") - F.col("arrived_later")
    live_score, _ = S.rule_fraud_score(F.col("amount"), live)
    final_score, _ = S.rule_fraud_score(F.col("amount"), F.col("velocity"))
    alert = F.lit(S.ALERT_THRESHOLD)
    return late.select(
        "seq", "event_id", "user_id",
        live.alias("live_velocity"),
        F.col("velocity").alias("final_velocity"),
        live_score.alias("live_score"),
        final_score.alias("final_score"),
        ((final_score >= alert) & (live_score < alert)).alias("missed_alert"),
    )


def correct_scores(raw: DataFrame, out_dir: str) -> DataFrame:
    """Add corrections to ``corrections`` and missed alerts to ``fraud_alerts``
    under ``out_dir``. Returns the corrections."""
    append_new(late_score_corrections(raw), f"{out_dir}/corrections")
    landed = raw.sparkSession.read.parquet(f"{out_dir}/corrections")
    missed = landed.filter("missed_alert").select(
        "seq", "event_id", "user_id", F.col("final_velocity").alias("velocity"), F.col("final_score").alias("fraud_score")
    )
    append_new(missed, f"{out_dir}/fraud_alerts")
    return landed


def dead_letter_redrive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redrive_dead_letters(I.raw_events(spark, tables_dir), new_run_dir(spark, "redrive"))


def late_score_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correct_scores(I.raw_events(spark, tables_dir), new_run_dir(spark, "corrections"))
