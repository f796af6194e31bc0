"""A store of the ids that a growing table already holds, kept apart by hash.

Looking up new rows in a table of all past ids would shuffle those ids every time.
The store is a bucketed Spark table instead: Spark reads each bucket where it lies
and only moves the new rows. A log beside it names the runs whose ids are complete,
so a run that stopped between writing its rows and its ids is made good by the next.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import read_if_present

ID_BUCKETS = 64


def _bucketed_table(spark: SparkSession, folder: str, key: str, buckets: int) -> str:
    """Name of the session's table over ``folder``, whose files outlive the session."""
    name = f"ids_{hashlib.md5(folder.encode()).hexdigest()[:16]}"
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (`{key}` STRING) USING parquet "
        f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    spark.catalog.refreshTable(name)
    return name


def stored_ids(
    table: DataFrame, path: str, key: str = "event_id", run: str = "run_id", buckets: int = ID_BUCKETS
) -> DataFrame:
    """All ids of ``table``, from the store at ``path``, after adding those of the
    runs that the store lacks. Repeats are possible, nulls are not.

    Runs are told apart by the column ``run``; rows without one count as one run, read
    once. Another number of ``buckets`` starts a new store, as does a new path: both are
    filled from the table, which also joins the small files of many runs."""
    spark = table.sparkSession
    folder = f"{path.rstrip('/')}/buckets-{buckets}"
    log = read_if_present(spark, f"{folder}/runs", "run string")
    name = _bucketed_table(spark, f"{folder}/ids", key, buckets)
    rows = table.select(F.coalesce(F.col(run), F.lit("")).alias("run"), F.col(key))
    missing = [r.run for r in rows.select("run").distinct().join(log, "run", "left_anti").collect()]
    if missing:
        ids = rows.filter(F.col("run").isin(missing) & F.col(key).isNotNull()).select(key)
        ids.repartition(buckets, key).write.insertInto(name)
        spark.createDataFrame([(r,) for r in missing], "run string").coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    return spark.table(name)


def without_stored(batch: DataFrame, stored: DataFrame, key: str = "event_id") -> DataFrame:
    """The rows of ``batch`` whose id is not among ``stored``.

    The stored ids stream past a hash table of the batch's ids, bucket by bucket, so they
    are neither moved nor sorted; only those found again take part in the second join."""
    wanted = batch.select(key).distinct().hint("shuffle_hash")
    found = stored.select(key).join(wanted, key, "left_semi").distinct()
    return batch.join(found, key, "left_anti")
