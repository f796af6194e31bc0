"""Trailing per-key event counts (transaction velocity) over a table.

For every row, count the rows of the same key that come no later in
(time, tiebreak) order and whose time is strictly after time minus the
window. A plain ``rangeBetween(-W, 0)`` frame is wrong twice: it keeps a row
exactly W old and counts later rows that share the timestamp. Instead::

    velocity = row_number() over (key order by time, tiebreak)
             - count(*) over (key order by time range between unbounded preceding and W preceding)

Skew: a single key (a very active user) may hold a large share of all rows,
and a window partitioned only by key would put all of them in one task. Rows
are therefore partitioned by (key, time bucket). A row within W of the end of
its bucket is also copied into the next bucket, where it only serves as
context. Every row then finds its whole trailing window inside its own
partition, and a hot key spreads over as many tasks as it has buckets. The
plan is one exchange on (key, bucket) and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW_US = 10 * 60 * 1_000_000
DEFAULT_BUCKET_US = 60 * 60 * 1_000_000


def floor_div(t: Column, size: int) -> Column:
    """Floor of ``t / size`` for long microseconds: subtracting ``pmod`` leaves
    an exact multiple of ``size``, so the division is exact."""
    return ((t - F.pmod(t, F.lit(size))) / F.lit(size)).cast("long")


def in_buckets(df: DataFrame, time_us: str, window_us: int, bucket_us: int) -> DataFrame:
    """Add ``_own_bucket`` and ``_bucket``. A row within ``window_us`` of the end
    of its bucket also appears in the next one, as context."""
    if bucket_us < window_us:
        raise ValueError("bucket_us must be at least window_us")
    t = F.col(time_us)
    bucket = floor_div(t, bucket_us)
    next_start = (bucket + F.lit(1)) * F.lit(bucket_us)
    buckets: Column = F.when(
        t >= next_start - F.lit(window_us), F.array(bucket, bucket + F.lit(1))
    ).otherwise(F.array(bucket))
    return df.withColumn("_own_bucket", bucket).withColumn("_bucket", F.explode(buckets))


def trailing_count(
    df: DataFrame,
    key: str,
    time_us: str,
    tiebreak: str,
    window_us: int = DEFAULT_WINDOW_US,
    bucket_us: int = DEFAULT_BUCKET_US,
    out: str = "velocity",
) -> DataFrame:
    """Add ``out``: rows of the same ``key`` in ``(t - window_us, t]`` that come
    no later in (``time_us``, ``tiebreak``) order, the row itself included.

    ``time_us`` is a long column of microseconds; ``bucket_us`` must be at
    least ``window_us``.
    """
    spread = in_buckets(df, time_us, window_us, bucket_us)
    part = Window.partitionBy(key, "_bucket")
    ordered = part.orderBy(time_us, tiebreak)
    older = part.orderBy(time_us).rangeBetween(Window.unboundedPreceding, -window_us)
    counted = spread.withColumn(
        out, F.row_number().over(ordered).cast("long") - F.count(F.lit(1)).over(older)
    )
    return counted.filter(F.col("_bucket") == F.col("_own_bucket")).drop("_bucket", "_own_bucket")


def overtaken_count(
    df: DataFrame,
    key: str,
    time_us: str,
    arrival: str,
    window_us: int = DEFAULT_WINDOW_US,
    bucket_us: int = DEFAULT_BUCKET_US,
    out: str = "arrived_later",
) -> DataFrame:
    """Rows of ``df`` that came before an older event of their own window, with
    ``out``: the rows of the same ``key`` in ``(t - window_us, t)`` that have a
    larger ``arrival``. Other rows are left out.

    No pairs are formed. Arrival ranks are halved again and again, and any two
    rows are in the two halves of one block exactly once; there, a window over
    time counts the second half's rows for those of the first. Only buckets in
    which events came out of order go through this."""
    part = Window.partitionBy(key, "_bucket")
    arrived = part.orderBy(arrival)
    newest_before = F.max(time_us).over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    ranked = in_buckets(df, time_us, window_us, bucket_us).withColumns(
        {"_rank": F.row_number().over(arrived) - 1, "_late": F.coalesce(F.col(time_us) < newest_before, F.lit(False))}
    )
    disordered = ranked.withColumns({"_any": F.max("_late").over(part), "_last": F.max("_rank").over(part)}).filter("_any")
    halved = disordered.withColumn("_level", F.expr("explode(sequence(0, length(bin(_last)) - 1))")).withColumns(
        {"_second": F.expr("shiftright(_rank, _level) % 2"), "_block": F.expr("shiftright(_rank, _level + 1)")}
    )
    older = Window.partitionBy(key, "_bucket", "_level", "_block").orderBy(time_us).rangeBetween(1 - window_us, -1)
    counted = halved.withColumn(out, F.sum("_second").over(older))
    firsts = counted.filter((F.col("_second") == 0) & (F.col("_bucket") == F.col("_own_bucket")))
    return firsts.groupBy(*df.columns).agg(F.sum(out).alias(out)).filter(F.col(out) > 0)
