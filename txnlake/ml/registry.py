"""Model store: fitted pipelines saved under name and version with metadata."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from txnlake.session import read_table

METADATA_SCHEMA = (
    "model_name string, version string, trained_at timestamp, features array<string>, "
    "feature_profile string, artifact_path string, settings map<string,string>"
)
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class SavedModel:
    model_name: str
    version: str
    trained_at: dt.datetime
    features: list[str]
    feature_profile: str
    artifact_path: str
    settings: dict[str, str] = field(default_factory=dict)


def load_metadata(spark: SparkSession, root: str, name: str, version: str) -> SavedModel:
    row = spark.read.schema(METADATA_SCHEMA).option("timestampFormat", _TS_FORMAT).json(f"{root.rstrip('/')}/{name}/{version}/metadata").first()
    return SavedModel(row.model_name, row.version, row.trained_at, list(row.features or []),
                      row.feature_profile, row.artifact_path, dict(row.settings or {}))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def latest_model_version(registry: DataFrame) -> DataFrame:
    """Per model, the registration trained last (not the largest version text).
    Identical repeated registrations count once."""
    w = Window.partitionBy("model_name").orderBy(F.desc("trained_at"), F.desc("version"))
    return (
        registry.dropDuplicates()
        .withColumn("_pick", F.row_number().over(w))
        .filter("_pick = 1")
        .select("model_name", "version", "trained_at", "features", "artifact_path")
    )


def latest_model_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_model_version(read_table(spark, tables_dir, "model_versions"))


# Equivalent SQL (DuckDB) over the model_versions table.
LATEST_MODEL_VERSION_SQL = """
SELECT model_name, version, trained_at, features, artifact_path
FROM (SELECT DISTINCT * FROM model_versions)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, version DESC) = 1
"""
