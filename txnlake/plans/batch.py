"""The hourly batch: Silver with features, quality checks, Gold, then training and
saving the model, in one Spark session.

New Bronze files are landed incrementally (append under the run date, then the
checkpoint), and Gold is kept as daily sums, so an hourly run reads what arrived
since the last one. Rows that fail a quality check are set aside with the checks
they failed, and Gold and training go on with the others; with ``strict`` they stop
the run instead. Without Silver, the checks, Gold and training are skipped. The
result is one row per step with its outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.ml.train import train_high_value_model
from txnlake.plans import gold as G
from txnlake.plans import silver as Sv
from txnlake.session import new_run_dir, read_if_present, read_table

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"


def hourly_batch_run(
    spark: SparkSession,
    objects: DataFrame,
    silver_path: str,
    manifest_path: str,
    gold_path: str,
    sums_path: str,
    quarantine_path: str,
    model_root: str,
    run_date: dt.date,
    seed_manifest: DataFrame | None = None,
    seed_silver: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the batch steps and return the step report.

    ``seed_manifest`` and ``seed_silver`` hold state of earlier runs kept
    outside the folders (for example a Silver table landed by another
    job); they are read, never written.
    """
    landed = Sv.silver_incremental(
        spark, objects, manifest_path, silver_path, run_date, seed_manifest, seed_silver
    )
    steps = [("silver", "appended", landed.count(), f"rows landed for {run_date}")]

    silver = read_if_present(spark, silver_path, Sv.SILVER_SCHEMA).drop("run_id")
    if seed_silver is not None:
        silver = silver.unionByName(Sv.with_training_features(seed_silver).select(*silver.columns))
    if silver.isEmpty():
        steps += [(step, "skipped", 0, "no Silver") for step in ("quality_gate", "gold", "train")]
        return spark.createDataFrame(steps, REPORT_SCHEMA)

    found = G.add_daily_sums(spark, silver, sums_path, quarantine_path)
    failed = ", ".join(f"{c} ({found[c]} rows)" for c in G.QUALITY_CHECKS if found.get(c))
    outcome = "passed" if not failed else "failed" if strict else "set_aside"
    steps.append(("quality_gate", outcome, found.get("set_aside", 0), failed or ", ".join(G.QUALITY_CHECKS)))
    if failed and strict:
        steps += [(step, "not_run", 0, "stopped by the quality gate") for step in ("gold", "train")]
        return spark.createDataFrame(steps, REPORT_SCHEMA)

    snapshot = G.metrics_from_sums(spark, sums_path).withColumn("snapshot_date", F.lit(run_date))
    written = G.write_snapshots(snapshot, gold_path).where(F.col("snapshot_date") == F.lit(run_date))
    steps.append(("gold", "written", written.count(), "snapshot replaced"))
    good = silver.where(F.size(G.failed_checks()) == 0)
    rows = good.count()
    if rows:
        _, meta, _ = train_high_value_model(spark, good, model_root)
        steps.append(("train", "saved", rows, f"{meta.model_name} {meta.version}"))
    else:
        steps.append(("train", "skipped", 0, "no good rows"))
    return spark.createDataFrame(steps, REPORT_SCHEMA)


def hourly_batch_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly run over the tables folder, with the given Silver table and
    checkpoint as the state of earlier runs."""
    run = new_run_dir(spark, "hourly_batch")
    return hourly_batch_run(
        spark,
        read_table(spark, tables_dir, "bronze_files"),
        silver_path=f"{run}/silver",
        manifest_path=f"{run}/manifest",
        gold_path=f"{run}/gold",
        sums_path=f"{run}/gold_sums",
        quarantine_path=f"{run}/quarantine",
        model_root=f"{run}/models",
        run_date=dt.datetime.now(dt.timezone.utc).date(),
        seed_manifest=read_table(spark, tables_dir, "silver_manifest"),
        seed_silver=read_table(spark, tables_dir, "silver_events"),
    )
