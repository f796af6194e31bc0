"""Conversations as one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_turns(turns: DataFrame, missing: str = "") -> DataFrame:
    """``conv_id`` and its ``turns`` (turn, role, text) in order of ``turn``,
    nulls first, then of role and text. A null role or text becomes ``missing``.
    Rows without a conv_id form a conversation without an id."""
    role, text = (F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in ("role", "text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.col("turn"), role, text))).alias("turns"))
