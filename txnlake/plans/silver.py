"""Silver: typed, deduplicated events refined from Bronze.

Jobs here take DataFrames in and write to folders given as arguments; the
``*_job`` entry points read a tables folder and write under a fresh run
folder of the session's shared work root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions import scoring as S
from txnlake.functions.timeparse import date_parts, parse_iso_utc, utc_date
from txnlake.operators.id_store import stored_ids, without_stored
from txnlake.operators.partitioning import spread
from txnlake.plans import ingest as I
from txnlake.session import new_run_dir, read_if_present, read_table, table_path
from txnlake.sources import bronze as B

SILVER_FULL_COLUMNS = (
    "event_id", "user_id", "amount", "device_type", "country", "timestamp",
    "fraud_score", "velocity", "risk_score", "risk_label", "is_high_value",
)
# Columns incremental Silver requires from new Bronze records.
SILVER_REQUIRED = (
    "event_id", "user_id", "amount", "device_type", "country", "timestamp",
    "risk_score", "is_high_value",
)


class MissingColumnsError(ValueError):
    """Input lacks columns a job requires."""


def _first_processed(df: DataFrame) -> DataFrame:
    """One row per event id: earliest processing time, then smallest path, so
    a redelivery never raises a score."""
    w = Window.partitionBy("event_id").orderBy(
        F.asc_nulls_last(parse_iso_utc(F.col("processed_at"))),
        F.asc_nulls_last("processed_at"),
        F.asc("path"),
    )
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def silver_full(objects: DataFrame) -> DataFrame:
    """All enriched Bronze as one typed row per event id."""
    scanned = B.scan_bronze_json(objects).filter(F.col("event_id").isNotNull())
    return _first_processed(scanned).select(*SILVER_FULL_COLUMNS)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` and return it as read back."""
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)


SILVER_TYPES = {"amount": "double", "risk_score": "double", "is_high_value": "boolean"}


def enforce_types(df: DataFrame, strict: bool = False, types: dict[str, str] = SILVER_TYPES) -> DataFrame:
    """Cast the typed Silver columns present in ``df``. Lenient casts turn
    values that do not convert into null; strict casts fail the job on them."""
    casts = {
        c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items() if c in df.columns
    }
    return df.withColumns(casts)


def with_training_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "device_risk_score": S.training_device_risk(F.col("device_type")),
            "country_risk_flag": S.training_country_flag(F.col("country")),
        }
    )


MANIFEST_SCHEMA = "file_key string, run_at timestamp"
SILVER_SCHEMA = (
    "event_id string, user_id string, amount double, device_type string, country string, "
    "timestamp string, risk_score double, is_high_value boolean, "
    "device_risk_score double, country_risk_flag int, run_id string, run_date date"
)


def stage_records(fresh: DataFrame, path: str) -> DataFrame:
    """Typed records with an event id from ``fresh`` Bronze objects, written to ``path``
    and read back, so that bodies are parsed once.

    Raises :class:`MissingColumnsError` when the records together lack a required column."""
    seen = Observation()
    present = [F.max(F.col("_v")[c].isNotNull()).alias(c) for c in SILVER_REQUIRED]
    parsed = B.parse_enriched(fresh).filter("ok").observe(seen, F.count(F.lit(1)).alias("_records"), *present)
    B.typed_records(parsed).filter(F.col("event_id").isNotNull()).write.parquet(path)
    if seen.get["_records"]:
        missing = [c for c in SILVER_REQUIRED if not seen.get[c]]
        if missing:
            raise MissingColumnsError(f"new Bronze records lack columns: {', '.join(missing)}")
    return fresh.sparkSession.read.parquet(path)


def silver_incremental(
    spark: SparkSession,
    objects: DataFrame,
    manifest_path: str,
    silver_path: str,
    run_date: dt.date,
    seed_manifest: DataFrame | None = None,
    seed_silver: DataFrame | None = None,
    ids_path: str | None = None,
) -> DataFrame:
    """Land unprocessed Bronze files into Silver under ``run_date`` and record
    them in the checkpoint at ``manifest_path`` after the write.

    The checkpoint and Silver are read from their folders (plus optional seed
    tables holding earlier state). No new file is a no-op. Rows with a null event
    id or one already in Silver are dropped; among new copies the earliest processed
    is kept. A rerun after a crash between the two writes therefore lands nothing
    twice. A damaged checkpoint file counts as empty, in this run and later ones; a
    damaged Silver stops the job.

    The event ids of Silver are looked up in a store at ``ids_path`` (default: beside
    Silver), which each run brings up to date first; it can be rebuilt from Silver by
    naming a new path. Returns the rows that this run appended.
    """
    manifest = read_if_present(spark, manifest_path, MANIFEST_SCHEMA, ignoreCorruptFiles=True)
    silver = read_if_present(spark, silver_path, SILVER_SCHEMA)
    run_id = uuid.uuid4().hex
    work = new_run_dir(spark, "silver_batch")
    if seed_manifest is not None:
        manifest = manifest.unionByName(seed_manifest.select("file_key", "run_at"))
    B.unprocessed_files(objects, manifest).select("path").write.parquet(f"{work}/files")
    new_files = spark.read.parquet(f"{work}/files")
    if new_files.isEmpty():
        return spark.createDataFrame([], SILVER_SCHEMA).drop("run_id", "run_date")

    fresh = objects.join(new_files, "path", "left_semi")
    batch = _first_processed(stage_records(fresh, f"{work}/records"))
    batch = without_stored(batch, stored_ids(silver, ids_path or f"{silver_path.rstrip('/')}_ids"))
    if seed_silver is not None:
        batch = without_stored(batch, seed_silver)
    stamp = dt.datetime.now(dt.timezone.utc)
    (
        with_training_features(batch.select(*SILVER_REQUIRED))
        .withColumns({"run_id": F.lit(run_id), "run_date": F.lit(run_date)})
        .write.mode("append")
        .partitionBy("run_date")
        .parquet(silver_path)
    )
    (
        new_files.select(F.col("path").alias("file_key"), F.lit(stamp).alias("run_at"))
        .write.mode("append")
        .parquet(manifest_path)
    )
    landed = spark.read.schema(SILVER_SCHEMA).parquet(silver_path)
    return landed.filter((F.col("run_date") == F.lit(run_date)) & (F.col("run_id") == run_id)).drop("run_id", "run_date")


def silver_compaction(silver: DataFrame) -> DataFrame:
    """One row per event id: the earliest run, then the smallest risk score."""
    w = Window.partitionBy("event_id").orderBy(F.asc("run_date"), F.asc_nulls_last("risk_score"))
    return (
        silver.filter(F.col("event_id").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .filter("_pick = 1")
        .drop("_pick")
    )


def encode_keyed_json(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows as JSON messages keyed by ``key``, ready for a Kafka or file sink."""
    return silver.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in silver.columns])).alias("value"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send (key, value) messages to a Kafka topic; needs the Kafka connector."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write (key, value) messages as JSON Lines, replacing ``path``."""
    messages.select("key", "value").write.mode("overwrite").json(path)


def union_parquet_batches(spark: SparkSession, prefix: str, recursive: bool = False) -> DataFrame:
    """All Parquet batches under ``prefix`` as one table, columns aligned by
    name; a column missing from a batch is null there.

    By default batches sit under ``name=value`` partition folders (or directly
    under the prefix) and the partition values become columns. ``recursive``
    reads ``.parquet`` files at any depth instead, without partition columns.
    """
    reader = spark.read.option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.parquet(prefix)


def write_bronze_partitioned(
    enriched: DataFrame, path: str, batch_id: int = 0, partition_time: str = "event"
) -> None:
    """Write enriched events as JSON Lines under ``year=/month=/day=/batch=``.

    ``partition_time`` picks the date: ``event`` (event time) or
    ``processing`` (processing time). Rewriting the same batch replaces its
    files, so a replayed batch leaves no duplicates. Rows are dealt by date, small
    dates together and large ones split, so the number of files follows the data.
    """
    stamp = {"event": "event_time", "processing": "processed_at"}[partition_time]
    year, month, day = date_parts(utc_date(F.col(stamp)))
    out = enriched.withColumns(
        {"year": year, "month": month, "day": day, "batch": F.lit(batch_id).cast("long")}
    )
    (
        out.hint("rebalance", "year", "month", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day", "batch")
        .json(path)
    )


BRONZE_JSON_SCHEMA = (
    "seq bigint, event_id string, user_id string, amount double, device_type string, "
    "country string, timestamp string, event_time timestamp, velocity bigint, "
    "fraud_score double, fraud_reason string, risk_score double, risk_label string, "
    "is_high_value boolean, processed_at timestamp, "
    "year string, month string, day string, batch bigint"
)


def read_bronze_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines written by :func:`write_bronze_partitioned`; the date
    parts stay zero-padded strings."""
    return spark.read.schema(BRONZE_JSON_SCHEMA).json(path)


# Entry points over a tables folder -------------------------------------------------


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "bronze_files"))


def scan_bronze_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of readable enriched files; unreadable ones are written to a
    quarantine folder of the run instead of being retried."""
    objects = _objects(spark, tables_dir)
    B.unreadable_enriched(objects).write.mode("overwrite").parquet(f"{new_run_dir(spark, 'bronze_scan')}/quarantine")
    return B.scan_bronze_json(objects)


def validate_enriched_v2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_enriched_v2(_objects(spark, tables_dir))


def unprocessed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.unprocessed_files(_objects(spark, tables_dir), read_table(spark, tables_dir, "silver_manifest"))


def bronze_silver_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bronze_silver_reconciliation(
        _objects(spark, tables_dir), read_table(spark, tables_dir, "silver_manifest")
    )


def silver_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver from all enriched Bronze into a fresh table and read it back."""
    out = new_run_dir(spark, "silver_full")
    return overwrite_table(silver_full(_objects(spark, tables_dir)), out)


def silver_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land new Bronze files with the given Silver and checkpoint tables as
    the state of earlier runs."""
    run = new_run_dir(spark, "silver_incremental")
    return silver_incremental(
        spark,
        _objects(spark, tables_dir),
        manifest_path=f"{run}/manifest",
        silver_path=f"{run}/silver",
        run_date=dt.datetime.now(dt.timezone.utc).date(),
        seed_manifest=read_table(spark, tables_dir, "silver_manifest"),
        seed_silver=read_table(spark, tables_dir, "silver_events"),
    )


def silver_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "silver_compaction")
    return overwrite_table(silver_compaction(read_table(spark, tables_dir, "silver_events")), out)


def encode_keyed_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_keyed_json(read_table(spark, tables_dir, "silver_events"))


def union_silver_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_parquet_batches(spark, table_path(tables_dir, "silver_events"))


def write_bronze_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land enriched raw events partitioned by event date, then count what
    reads back per partition."""
    out = new_run_dir(spark, "bronze")
    enriched = I.enrich(I.raw_events(spark, tables_dir)).select(*I.ENRICHED_COLUMNS)
    write_bronze_partitioned(enriched, out, batch_id=0)
    back = read_bronze_partitioned(spark, out)
    return back.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("events"))
