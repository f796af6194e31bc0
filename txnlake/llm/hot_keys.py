"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1_000


def join_hot(left: DataFrame, right: DataFrame, key: str, rows: str) -> DataFrame:
    """Inner join with a table of distinct keys that tells in ``rows`` how many
    rows of ``left`` have each key, at most.

    Keys with more than one in ``SHARE`` of all rows are looked up where the rows
    lie. There are fewer than ``SHARE`` of them, whatever the size of the tables;
    only the others are shuffled."""
    total = right.agg(F.sum(rows)).first()[0] or 0
    hot = F.col(rows) * SHARE > total
    few = right.where(hot)
    others = left.join(F.broadcast(few.select(key)), key, "left_anti").join(right.where(~hot), key)
    return left.join(F.broadcast(few), key).unionByName(others)
