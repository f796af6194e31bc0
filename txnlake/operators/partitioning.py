"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks (default:
    the cluster's default parallelism) before CPU-heavy per-record work such
    as JSON parsing.

    A source with few splits (one large row group, a topic with three
    partitions) would otherwise parse on a handful of cores. Inputs that
    already have enough partitions, which is the case for any large scan, are
    returned unchanged, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
