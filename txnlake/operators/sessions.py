"""Sessions: runs of a key's events without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.velocity import DEFAULT_BUCKET_US, DEFAULT_WINDOW_US, in_buckets


def sessions(
    df: DataFrame, key: str, time_us: str, gap_us: int = DEFAULT_WINDOW_US, bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """(``key``, ``start_us``, ``end_us``, ``events``) per session. A gap of more
    than ``gap_us`` starts a new one.

    Gaps are found within (key, time bucket), so a busy key spreads over its
    buckets. Each bucket then gives one row per session it touches, and only
    these rows, few however many events there are, are put together per key."""
    ordered = Window.partitionBy(key, "_bucket").orderBy(time_us)
    previous = F.lag(time_us).over(ordered)
    own = F.col("_bucket") == F.col("_own_bucket")
    begins = own & (previous.isNull() | (F.col(time_us) - previous > gap_us))
    marked = in_buckets(df.select(key, time_us), time_us, gap_us, bucket_us).withColumn("_begin", F.when(begins, F.col(time_us)))
    begun = marked.withColumn("_begun", F.last("_begin", ignorenulls=True).over(ordered)).filter(own)
    parts = begun.groupBy(key, "_bucket", "_begun").agg(
        F.min(time_us).alias("_first"), F.max(time_us).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    so_far = Window.partitionBy(key).orderBy("_first").rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("start_us", F.last("_begun", ignorenulls=True).over(so_far))
        .groupBy(key, "start_us")
        .agg(F.max("_last").alias("end_us"), F.sum("_n").alias("events"))
    )
