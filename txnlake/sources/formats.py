"""Reading training inputs by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.session import table_path


def scan_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Parquet for ``*.parquet`` paths and object-store prefixes ending in
    ``/``; anything else is CSV with a header row and inferred types."""
    if path.endswith(".parquet") or ("://" in path and path.endswith("/")):
        return spark.read.parquet(path)
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a table folder in ``fmt`` (``parquet`` by
    default, ``delta`` where that connector is installed)."""
    return spark.read.format(fmt).load(path)


def scan_by_extension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the reviewed-transactions training table by its path."""
    return scan_by_extension(spark, table_path(tables_dir, "reviewed_txns"))
