"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, keep: list[str], derived: list[str]) -> DataFrame:
    """Select ``keep`` and emit the ``derived`` columns through a one-row
    generator.

    The optimizer pushes a filter below a projection by inlining the
    projected expressions into the filter. When a derived column comes from
    parsing (JSON decoding, validation), that parses every record again for
    each reference in the filter. Filters on columns produced by a generator
    stay above it, so parsing happens once per record.
    """
    packed = F.array(F.struct(*[F.col(c) for c in derived]))
    return df.select(*keep, F.inline(packed))
