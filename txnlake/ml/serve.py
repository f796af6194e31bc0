"""Bulk scoring of requests with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import scoring as S
from txnlake.ml import registry as R
from txnlake.ml.requests import normalize_score_requests, with_profile_features
from txnlake.ml.train import class_one_probability, high_value_training_rows, train_high_value_model
from txnlake.session import new_run_dir, read_table


def score_requests(
    requests: DataFrame, model: PipelineModel, features: list[str], profile: str = "training"
) -> DataFrame:
    """Accepted requests scored with ``model`` on its own feature list and
    profile: risk score rounded half up to 4 places, label and decision from
    the unrounded probability. The model is loaded once by the caller and
    shipped to executors with the plan."""
    accepted = normalize_score_requests(requests).filter("accepted")
    feats = with_profile_features(accepted, profile).withColumns(
        {f: F.col(f).cast("double") for f in features}
    )
    scored = class_one_probability(model.transform(feats))
    p = F.col("p")
    return scored.select(
        "request_id",
        "user_id",
        S.round_half_up(p, 4).alias("risk_score"),
        S.risk_label(p).alias("risk_label"),
        S.risk_decision(p).alias("decision"),
    )


def model_roundtrip(spark: SparkSession, silver: DataFrame, registry_root: str) -> DataFrame:
    """Train, save with metadata, load back and score Silver with both copies
    in one pass. Returns one row: the registration and the largest
    probability difference."""
    model, meta, _ = train_high_value_model(spark, silver, registry_root)
    loaded = R.load_model(meta.artifact_path)
    back = R.load_metadata(spark, registry_root, meta.model_name, meta.version)
    rows = high_value_training_rows(silver)
    saved = class_one_probability(model.transform(rows)).select(
        *rows.columns, F.col("p").alias("p_saved")
    )
    both = class_one_probability(loaded.transform(saved)).withColumnRenamed("p", "p_loaded")
    diff = both.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.max(F.abs(F.col("p_saved") - F.col("p_loaded"))).alias("max_abs_diff"),
    )
    return diff.select(
        F.lit(back.model_name).alias("model_name"),
        F.lit(back.version).alias("version"),
        F.lit(back.trained_at).cast("timestamp").alias("trained_at"),
        F.array(*[F.lit(f) for f in back.features]).alias("features"),
        F.lit(back.artifact_path).alias("artifact_path"),
        "rows_scored",
        "max_abs_diff",
        (F.col("max_abs_diff") == 0).alias("identical"),
    )


def score_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the high-value model on Silver, save it, load it once, and score
    every accepted request."""
    root = new_run_dir(spark, "models")
    _, meta, _ = train_high_value_model(spark, read_table(spark, tables_dir, "silver_events"), root)
    model = R.load_model(meta.artifact_path)
    return score_requests(read_table(spark, tables_dir, "score_requests"), model, meta.features, meta.feature_profile)


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "models")
    return model_roundtrip(spark, read_table(spark, tables_dir, "silver_events"), root)
