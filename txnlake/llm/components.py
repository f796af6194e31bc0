"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for every
    node that is not the smallest itself.

    ``links`` has columns ``a`` and ``b``. Each turn hangs every node's larger
    neighbours, then its smaller ones, on the smallest that it knows, until all
    links lead straight to a component's smallest node. The links of each turn
    are written under ``folder``, so a lost executor costs one turn at most.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/turn={turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = state, turn + 1

        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", "m")).distinct()
