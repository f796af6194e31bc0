"""Session helpers: the shared work folder and per-run output folders.

Jobs that write tables need a folder every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only a local-mode session without one gets a
fresh temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="txnlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/txnlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", **options):
    """The files under ``path``; an empty table if the path does not exist yet.
    Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
