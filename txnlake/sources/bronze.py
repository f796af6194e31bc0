"""Bronze object listings: scanning, the Silver checkpoint and reconciliation.

Bronze objects arrive as ``(path, body, last_modified, size_bytes)`` rows,
either from an object listing table or from files under a prefix
(:func:`read_objects`). Paths look like
``bronze/<enriched|fraud_alerts|dlq>/year=YYYY/month=MM/day=DD/<id>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import json_rules as J
from txnlake.operators.projection import fence

ENRICHED_PREFIX = "bronze/enriched/"

# Fields of an enriched Bronze record: the raw event, the rule score written
# at ingest, and the v2 risk fields.
ENRICHED_FIELDS = (
    "event_id", "user_id", "amount", "device_type", "country", "timestamp",
    "fraud_score", "fraud_reason", "processed_at", "velocity",
    "risk_score", "risk_label", "is_high_value",
)
_FIELD_TYPES = {
    "amount": "double", "fraud_score": "double", "risk_score": "double",
    "velocity": "bigint", "is_high_value": "boolean",
}


def read_objects(spark: SparkSession, prefix: str, glob: str = "*") -> DataFrame:
    """Files under ``prefix`` (recursively) as ``(path, body, last_modified,
    size_bytes)`` rows; ``path`` is relative to the prefix's parent folder, so
    a prefix ``.../bronze`` yields keys starting with ``bronze/``."""
    root = prefix.rstrip("/")
    parent = root.rsplit("/", 1)[0] + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(
        F.substring_index(F.col("path"), parent, -1).alias("path"),
        F.col("content").cast("string").alias("body"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
    )


def is_enriched_json(path: Column, prefix: str = ENRICHED_PREFIX) -> Column:
    return path.startswith(prefix) & path.endswith(".json")


def path_date_parts(path: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month, day strings from ``year=/month=/day=`` parts."""
    return tuple(
        F.nullif(F.regexp_extract(path, rf"(^|/){part}=([^/]*)/", 2), F.lit(""))
        for part in ("year", "month", "day")
    )


def parse_enriched(objects: DataFrame, prefix: str = ENRICHED_PREFIX) -> DataFrame:
    """Enriched ``.json`` objects with ``ok`` (body is one JSON object) and
    ``_v``, the body's fields as variants (null when absent)."""
    files = objects.filter(is_enriched_json(F.col("path"), prefix))
    parsed = J.parse_object_fields(F.col("body"), ENRICHED_FIELDS)
    staged = files.withColumn("_p", parsed).withColumns({"ok": F.col("_p.ok"), "_v": F.col("_p.v")})
    return fence(staged, objects.columns, ["ok", "_v"])


def _typed_fields(v: Column) -> list[Column]:
    return [
        J.variant_as(v[name], _FIELD_TYPES.get(name, "string")).alias(name)
        for name in ENRICHED_FIELDS
    ]


def typed_records(parsed: DataFrame) -> DataFrame:
    """Typed fields of readable objects from :func:`parse_enriched`, with the date parts
    of their paths."""
    year, month, day = path_date_parts(F.col("path"))
    return parsed.select("path", *_typed_fields(F.col("_v")), year.alias("year"), month.alias("month"), day.alias("day"))


def scan_bronze_json(objects: DataFrame, prefix: str = ENRICHED_PREFIX) -> DataFrame:
    """One typed row per enriched Bronze file whose body is one JSON object.

    Absent fields and JSON nulls are null, NaN stays NaN; year, month and day
    come from the path. Unreadable files are left out (see
    :func:`unreadable_enriched`)."""
    return typed_records(parse_enriched(objects, prefix).filter("ok"))


def unreadable_enriched(objects: DataFrame, prefix: str = ENRICHED_PREFIX) -> DataFrame:
    """Enriched ``.json`` objects whose body is not one JSON object, set aside."""
    return parse_enriched(objects, prefix).filter(~F.col("ok")).select(*objects.columns)


def validate_enriched_v2(objects: DataFrame, prefix: str = ENRICHED_PREFIX) -> DataFrame:
    """Check readable enriched files against the open v2 enriched schema: required
    strings, numbers (NaN allowed, null not) and a boolean; extras allowed."""
    v = F.col("_v")
    strings = ("event_id", "user_id", "device_type", "country", "timestamp", "risk_label")
    numbers = ("amount", "risk_score")
    ok = F.lit(True)
    for name in strings:
        ok = ok & J.is_json_string(v[name])
    for name in numbers:
        ok = ok & J.is_json_number(v[name])
    ok = ok & J.is_json_boolean(v["is_high_value"])
    return (
        parse_enriched(objects, prefix)
        .filter("ok")
        .select("path", ok.alias("valid"), F.lit("v2").alias("version"))
    )


def manifest_keys(manifest: DataFrame, key: str = "file_key") -> DataFrame:
    return manifest.select(F.col(key).alias("path")).filter(F.col("path").isNotNull()).distinct()


def unprocessed_files(objects: DataFrame, manifest: DataFrame, prefix: str = ENRICHED_PREFIX) -> DataFrame:
    """Enriched ``.json`` files the checkpoint has not recorded (exact match).

    An anti join on the key: both sides shuffle on path, or the adaptive
    planner broadcasts the manifest once its measured size is small."""
    files = objects.filter(is_enriched_json(F.col("path"), prefix))
    return files.join(manifest_keys(manifest), "path", "left_anti").select("path", "last_modified")


def bronze_silver_reconciliation(
    objects: DataFrame, manifest: DataFrame, prefix: str = ENRICHED_PREFIX
) -> DataFrame:
    """Per Bronze day: enriched files, how many the checkpoint processed, and
    how many are pending."""
    files = objects.filter(is_enriched_json(F.col("path"), prefix)).select("path")
    seen = manifest_keys(manifest).withColumn("_seen", F.lit(1))
    year, month, day = path_date_parts(F.col("path"))
    return (
        files.join(seen, "path", "left")
        .groupBy(year.alias("year"), month.alias("month"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), F.count("_seen").alias("processed"))
        .withColumn("pending", F.col("files") - F.col("processed"))
    )


# Equivalent SQL (DuckDB) over the bronze_files and silver_manifest tables.

UNPROCESSED_FILES_SQL = """
SELECT path, last_modified FROM bronze_files
WHERE starts_with(path, 'bronze/enriched/') AND suffix(path, '.json')
  AND path NOT IN (SELECT file_key FROM silver_manifest WHERE file_key IS NOT NULL)
"""

BRONZE_SILVER_RECONCILIATION_SQL = """
WITH f AS (
  SELECT path FROM bronze_files WHERE starts_with(path, 'bronze/enriched/') AND suffix(path, '.json')
), m AS (SELECT DISTINCT file_key FROM silver_manifest)
SELECT NULLIF(regexp_extract(path, '(^|/)year=([^/]*)/', 2), '') AS year,
       NULLIF(regexp_extract(path, '(^|/)month=([^/]*)/', 2), '') AS month,
       NULLIF(regexp_extract(path, '(^|/)day=([^/]*)/', 2), '') AS day,
       CAST(COUNT(*) AS BIGINT) AS files,
       CAST(COUNT(m.file_key) AS BIGINT) AS processed,
       CAST(COUNT(*) - COUNT(m.file_key) AS BIGINT) AS pending
FROM f LEFT JOIN m ON f.path = m.file_key
GROUP BY 1, 2, 3
"""
