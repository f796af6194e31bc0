"""Cumulative histograms in the monitoring convention.

Each bucket counts values less than or equal to its bound, so buckets are
cumulative and a value equal to a bound falls in it; ``+Inf`` counts every
value. All buckets come from one aggregation (one ``count_if`` per bound),
so empty buckets still appear, and only one partial row per task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bound_label(bound: float) -> str:
    return repr(float(bound))


def cumulative_histograms(
    df: DataFrame, bounds: dict[str, Sequence[float]], labels: dict[str, Sequence[str]] | None = None
) -> DataFrame:
    """(metric, bound, events, value_sum) rows for every column in ``bounds``,
    from one pass: one row per bound plus ``+Inf``.

    Nulls are ignored. ``value_sum`` is the sum of all counted values of the
    column, the same on each of its rows.
    """
    aggs, cells = [], []
    for value, limits in bounds.items():
        x = F.col(value)
        names = (labels or {}).get(value) or [bound_label(b) for b in limits]
        counts = [F.count_if(x <= F.lit(float(b))) for b in limits] + [F.count(x)]
        aggs.append(F.coalesce(F.sum(x.cast("double")), F.lit(0.0)).alias(f"_sum_{value}"))
        for i, (name, count) in enumerate(zip([*names, "+Inf"], counts, strict=True)):
            aggs.append(count.cast("long").alias(f"_{i}_{value}"))
            cells.append(F.struct(F.lit(value).alias("metric"), F.lit(name).alias("bound"),
                                  F.col(f"_{i}_{value}").alias("events"), F.col(f"_sum_{value}").alias("value_sum")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def cumulative_histogram(
    df: DataFrame, value: str, bounds: Sequence[float], labels: Sequence[str] | None = None
) -> DataFrame:
    """(bound, events, value_sum) rows of one column."""
    return cumulative_histograms(df, {value: bounds}, {value: labels} if labels else None).drop("metric")
