"""Scoring requests: parsing, type checks and serving features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import json_rules as J
from txnlake.functions import scoring as S
from txnlake.session import read_table

REQUEST_FIELDS = ("user_id", "amount", "device_type", "country", "velocity_10min")
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def first_of_retries(requests: DataFrame, retry_window: str = "1 day") -> DataFrame:
    """One row per request id. On a stream, an id is remembered for
    ``retry_window`` after it came. The clock runs on arrival, so no request is
    ever late and none is dropped but a retry."""
    if not requests.isStreaming:
        return requests.dropDuplicates(["request_id"])
    arrived = requests.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", retry_window)
    return arrived.dropDuplicatesWithinWatermark(["request_id"]).drop("_arrived")


def normalize_score_requests(requests: DataFrame, retry_window: str = "1 day") -> DataFrame:
    """Parse request bodies into typed fields.

    Accepted: a JSON object whose user_id, device_type and country are JSON
    strings; amount a finite number or a string holding one; velocity_10min
    absent (0), an integer, or a string holding an integer. Extra keys are
    ignored; no range or list checks. Retried requests (same id) count once.
    Rejected rows keep only the request id.
    """
    parsed = J.parse_object_fields(F.col("body"), REQUEST_FIELDS)
    staged = first_of_retries(requests.select("request_id", "body"), retry_window).withColumn("_p", parsed)
    ok = F.col("_p.ok")
    v = F.col("_p.v")

    def as_text(name):
        return J.variant_as(v[name], "string")

    amount_num = J.variant_as(v["amount"], "double")
    amount_txt = as_text("amount").try_cast("double")
    amount = (
        F.when(J.is_json_number(v["amount"]), amount_num)
        .when(J.is_json_string(v["amount"]) & as_text("amount").rlike(_NUMBER_TEXT), amount_txt)
    )
    amount_ok = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))

    vel = v["velocity_10min"]
    vel_num = J.variant_as(vel, "double")
    velocity = (
        F.when(vel.isNull(), F.lit(0).cast("long"))
        .when(J.is_json_number(vel) & (vel_num == F.floor(vel_num)), J.variant_as(vel, "bigint"))
        .when(J.is_json_string(vel) & as_text("velocity_10min").rlike(_INTEGER_TEXT),
              as_text("velocity_10min").try_cast("long"))
    )
    strings_ok = F.lit(True)
    for name in ("user_id", "device_type", "country"):
        strings_ok = strings_ok & J.is_json_string(v[name])
    accepted = F.coalesce(ok & strings_ok & amount_ok & velocity.isNotNull(), F.lit(False))
    staged = staged.withColumn("accepted", accepted)
    keep = F.col("accepted")
    return staged.select(
        "request_id",
        "accepted",
        F.when(keep, as_text("user_id")).alias("user_id"),
        F.when(keep, amount).alias("amount"),
        F.when(keep, as_text("device_type")).alias("device_type"),
        F.when(keep, as_text("country")).alias("country"),
        F.when(keep, velocity).alias("velocity_10min"),
    )


def with_profile_features(df: DataFrame, profile: str = "training") -> DataFrame:
    """Add device_risk_score, country_risk_flag and an integer is_high_value
    under a named feature profile (``training`` or ``serving``)."""
    device_risk, country_flag = S.FEATURE_PROFILES[profile]
    return df.withColumns(
        {
            "device_risk_score": device_risk(F.col("device_type")),
            "country_risk_flag": country_flag(F.col("country")),
            "is_high_value": S.high_value(F.col("amount")).cast("int"),
        }
    )


def serving_features(requests: DataFrame) -> DataFrame:
    """The five serving-profile features of each accepted request."""
    accepted = normalize_score_requests(requests).filter("accepted")
    return with_profile_features(accepted, "serving").select(
        "request_id", "amount", "velocity_10min", "device_risk_score", "country_risk_flag", "is_high_value"
    )


def normalize_score_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_score_requests(read_table(spark, tables_dir, "score_requests"))


def serving_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_features(read_table(spark, tables_dir, "score_requests"))
