"""Incremental processing of Bronze objects from a stream of listing rows.

The source is any stream of ``(path, body)`` rows, such as a table that object
notifications append to; every name is allowed. The checkpoint records what has
been handed out, so each object is processed once across restarts; with nothing
new a run ends without output. Objects whose body is not one JSON object are
written to a quarantine set instead of being retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions import json_rules as J
from txnlake.session import read_if_present
from txnlake.sources.bronze import ENRICHED_PREFIX, is_enriched_json

READABLE_SCHEMA = "path string, event_id string, batch bigint"
QUARANTINE_SCHEMA = "path string, body string, batch bigint"


def _process_batch(out_dir: str, prefix: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        enriched = batch.filter(is_enriched_json(F.col("path"), prefix))
        parsed = enriched.withColumn("_p", J.parse_object_fields(F.col("body"), ("event_id",))).persist()
        try:
            bid = F.lit(batch_id).cast("long").alias("batch")
            good = parsed.filter("_p.ok").select("path", J.variant_as(F.col("_p.v.event_id"), "string").alias("event_id"), bid)
            bad = parsed.filter(~F.col("_p.ok")).select("path", "body", bid)
            for df, name in ((good, "readable"), (bad, "quarantine")):
                (
                    df.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch")
                    .parquet(f"{out_dir}/{name}")
                )
        finally:
            parsed.unpersist()

    return run


def start_bronze_incremental(
    objects: DataFrame, out_dir: str, checkpoint_dir: str, prefix: str = ENRICHED_PREFIX, available_now: bool = True
) -> StreamingQuery:
    writer = objects.writeStream.foreachBatch(_process_batch(out_dir, prefix)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readable rows and the quarantined objects written so far."""
    return (
        read_if_present(spark, f"{out_dir}/readable", READABLE_SCHEMA),
        read_if_present(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA),
    )
