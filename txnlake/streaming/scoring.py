"""Continuous scoring of requests with a model loaded once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnlake.ml.serve import score_requests

SCORE_SCHEMA = "request_id string, user_id string, risk_score double, risk_label string, decision string"


def start_score_stream(
    requests: DataFrame,
    model: PipelineModel,
    features: list[str],
    out_dir: str,
    checkpoint_dir: str,
    profile: str = "training",
    available_now: bool = True,
) -> StreamingQuery:
    """Score a request stream; retried requests (same id) are scored once, and
    the file sink with its checkpoint never rescores a finished request."""
    scored = score_requests(requests, model, features, profile)
    writer = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
