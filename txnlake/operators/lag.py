"""Consumer lag: latest lag per series and sustained-breach detection.

A series is one (topic, partition, consumer group). Lag is the end offset
minus the committed offset, null before the first commit. A run is a
maximal stretch of consecutive breaching samples (lag above the limit); a
non-breaching or null-lag sample ends it, a missing scrape does not.

Runs are numbered with a running count of non-breaching samples per series,
so the whole detection is one exchange on the series and one sort. Offset
scrapes are a few per series per minute, so a series stays small even when
the event volume is huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("topic", "partition", "consumer_group")
LAG_LIMIT = 10_000
SUSTAIN_SECONDS = 300


def with_lag(samples: DataFrame) -> DataFrame:
    return samples.withColumn("lag", F.col("end_offset") - F.col("committed_offset"))


def distinct_samples(samples: DataFrame, series=SERIES) -> DataFrame:
    """Samples repeated with the same series and time count once."""
    return samples.dropDuplicates([*series, "sample_ts"])


def latest_lag(samples: DataFrame, series=SERIES) -> DataFrame:
    """Per series, the sample with the greatest time: its end and committed
    offsets and lag. Hash aggregation with partial aggregation; no sort."""
    return (
        samples.groupBy(*series)
        .agg(
            F.max("sample_ts").alias("sample_ts"),
            F.max_by("end_offset", "sample_ts").alias("end_offset"),
            F.max_by(F.struct("committed_offset"), "sample_ts")["committed_offset"].alias("committed_offset"),
        )
        .withColumn("lag", F.col("end_offset") - F.col("committed_offset"))
    )


def breach_runs(samples: DataFrame, limit: int = LAG_LIMIT, series=SERIES) -> DataFrame:
    """Breaching samples with ``run_start``, the first sample time of their run."""
    ordered = Window.partitionBy(*series).orderBy("sample_ts")
    marked = (
        with_lag(distinct_samples(samples, series))
        .withColumn("_breach", F.coalesce(F.col("lag") > F.lit(limit), F.lit(False)))
        .withColumn("_run", F.sum(F.when(F.col("_breach"), 0).otherwise(1)).over(ordered))
    )
    run = Window.partitionBy(*series, "_run")
    return (
        marked.filter("_breach")
        .withColumn("run_start", F.min("sample_ts").over(run))
        .drop("_breach")
    )


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def sustained_lag_alert(
    samples: DataFrame, limit: int = LAG_LIMIT, sustain_seconds: int = SUSTAIN_SECONDS, series=SERIES
) -> DataFrame:
    """Breaching samples at least ``sustain_seconds`` into their run."""
    runs = breach_runs(samples, limit, series)
    return runs.filter(_seconds_between(F.col("sample_ts"), F.col("run_start")) >= sustain_seconds).select(
        *series, "sample_ts", "lag", F.col("run_start").alias("breach_start")
    )


def breach_episodes(
    samples: DataFrame, limit: int = LAG_LIMIT, sustain_seconds: int = SUSTAIN_SECONDS, series=SERIES
) -> DataFrame:
    """One row per run: span, sample count, peak lag and whether it alerted."""
    runs = breach_runs(samples, limit, series)
    return (
        runs.groupBy(*series, "_run")
        .agg(
            F.min("sample_ts").alias("start_ts"),
            F.max("sample_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("samples"),
            F.max("lag").alias("peak_lag"),
        )
        .withColumn("fired", _seconds_between(F.col("end_ts"), F.col("start_ts")) >= sustain_seconds)
        .drop("_run")
    )
