"""Compare what a model was trained on with what it is asked to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.ml.requests import normalize_score_requests
from txnlake.session import read_table

CATEGORIES = ("device_type", "country")


def category_skew(training: DataFrame, serving: DataFrame, columns: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Rows and shares of every value of ``columns`` on both sides; null is a
    value of its own. A share is null where its side has no rows."""

    def cells(rows: DataFrame, is_training: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
        return rows.select(F.inline(pairs), F.lit(is_training).alias("t"), F.lit(1 - is_training).alias("s"))

    sums = [F.sum("t").alias("training_rows"), F.sum("s").alias("serving_rows")]
    both = cells(training, 1).union(cells(serving, 0)).groupBy("feature", "value").agg(*sums)
    totals = both.groupBy("feature").agg(F.sum("training_rows").alias("_t"), F.sum("serving_rows").alias("_s"))
    return both.join(totals, "feature").select(
        "feature", "value", "training_rows", "serving_rows",
        F.try_divide("training_rows", "_t").alias("training_share"),
        F.try_divide("serving_rows", "_s").alias("serving_share"),
    )


def training_serving_skew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with an amount, as the high-value model is trained on, against
    accepted scoring requests."""
    training = read_table(spark, tables_dir, "silver_events").filter(F.col("amount").isNotNull())
    serving = normalize_score_requests(read_table(spark, tables_dir, "score_requests")).filter("accepted")
    return category_skew(training, serving)


# Equivalent SQL (DuckDB) for requests already parsed into accepted_requests.
CATEGORY_SKEW_SQL = """
WITH cells AS (
  SELECT unnest(['device_type', 'country']) AS feature, unnest([device_type, country]) AS value, 1 AS t, 0 AS s
  FROM silver_events WHERE amount IS NOT NULL
  UNION ALL
  SELECT unnest(['device_type', 'country']), unnest([device_type, country]), 0, 1 FROM accepted_requests
),
counts AS (SELECT feature, value, SUM(t) AS t, SUM(s) AS s FROM cells GROUP BY feature, value)
SELECT feature, value, CAST(t AS BIGINT) AS training_rows, CAST(s AS BIGINT) AS serving_rows,
       t / NULLIF(SUM(t) OVER (PARTITION BY feature), 0) AS training_share,
       s / NULLIF(SUM(s) OVER (PARTITION BY feature), 0) AS serving_share
FROM counts
"""
