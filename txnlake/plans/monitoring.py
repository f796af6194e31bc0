"""Pipeline-health metrics from the consumer log, offset scrapes and Bronze.

The ingest service's counters, histograms and alert rules, computed as exact
aggregations over logged facts instead of sampled process metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import lag as L
from txnlake.operators.histograms import cumulative_histogram, cumulative_histograms
from txnlake.operators.partitioning import spread
from txnlake.session import read_table
from txnlake.sources import bronze as B

# Monitoring bucket bounds of the ingest service.
FRAUD_SCORE_BOUNDS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0)
VELOCITY_BOUNDS = (1, 2, 3, 5, 10, 20)
PROCESSING_SECONDS_BOUNDS = (0.01, 0.05, 0.1, 0.5, 1.0, 5.0)
# Default latency bounds of the metrics client library, used for uploads.
UPLOAD_SECONDS_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)

RATE_WINDOW_SECONDS = 300
RATE_SLIDE_SECONDS = 30


def distinct_log(log: DataFrame, *columns: str) -> DataFrame:
    """Consumer log lines shipped twice (same log id) count once.

    Copies are identical lines, so a distinct over the log id and the
    ``columns`` needed is exact; it runs as a hash aggregation with map-side
    combining rather than a sort."""
    return log.select("log_id", *columns).distinct()


def outcome_counts(log: DataFrame) -> DataFrame:
    """Counters: processed successes, failures by error type, upload errors by
    type and dead-letter writes. Each line adds to every counter it matches;
    one scan and one aggregation."""
    lines = distinct_log(log, "status", "error_type", "upload_error", "upload_prefix")

    def label(metric: str, value):
        return F.struct(F.lit(metric).alias("metric"), value.cast("string").alias("label"))

    tags = F.array_compact(
        F.array(
            F.when(F.col("status") == "success", label("processed", F.lit("success"))),
            F.when(F.col("status") == "failed", label("failed", F.col("error_type"))),
            F.when(F.col("upload_error").isNotNull(), label("upload_error", F.col("upload_error"))),
            F.when(F.col("upload_prefix") == "dlq", label("dead_letter", F.lit(None))),
        )
    )
    return (
        lines.select(F.explode(tags).alias("t"))
        .groupBy(F.col("t.metric").alias("metric"), F.col("t.label").alias("label"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    lines = distinct_log(log, "processing_seconds", "upload_seconds")
    lines = lines.select(F.col("processing_seconds").alias("processing"), F.col("upload_seconds").alias("upload"))
    return cumulative_histograms(lines, {"processing": PROCESSING_SECONDS_BOUNDS, "upload": UPLOAD_SECONDS_BOUNDS})


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 processing time per partition, with a rank
    error of at most 1/accuracy of the partition's values; fixed memory."""
    q = F.percentile_approx("processing_seconds", [0.5, 0.95, 0.99], accuracy)
    return (
        distinct_log(log, "kafka_partition", "processing_seconds")
        .filter(F.col("processing_seconds").isNotNull())
        .groupBy("kafka_partition")
        .agg(q.alias("_q"))
        .select("kafka_partition", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
    )


def processing_rate(
    log: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS, slide_seconds: int = RATE_SLIDE_SECONDS
) -> DataFrame:
    """Successes per second over sliding windows aligned to the epoch.

    Lines are first counted per slide-sized slot (one row per line, partial
    aggregation), and only the small slot table is fanned out to the
    ``window / slide`` windows that contain each slot."""
    if window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a multiple of slide_seconds")
    per_window = window_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    slots = (
        distinct_log(log, "logged_at", "status")
        .filter(F.col("status") == "success")
        .groupBy(F.floor(F.unix_micros("logged_at") / F.lit(slide_us)).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    starts = slots.select(
        F.explode(F.sequence(F.col("slot") - F.lit(per_window - 1), F.col("slot"))).alias("start_slot"), "n"
    )
    return (
        starts.groupBy("start_slot")
        .agg(F.sum("n").alias("events"))
        .select(
            F.timestamp_micros(F.col("start_slot") * F.lit(slide_us)).alias("window_start"),
            F.timestamp_micros((F.col("start_slot") + F.lit(per_window)) * F.lit(slide_us)).alias("window_end"),
            "events",
            (F.col("events") / F.lit(float(window_seconds))).alias("rate"),
        )
    )


def fraud_score_histogram(objects: DataFrame) -> DataFrame:
    scores = B.scan_bronze_json(objects).select("fraud_score").filter(
        F.col("fraud_score").isNotNull() & ~F.isnan("fraud_score")
    )
    return cumulative_histogram(scores, "fraud_score", FRAUD_SCORE_BOUNDS)


def velocity_histogram(objects: DataFrame) -> DataFrame:
    velocities = B.scan_bronze_json(objects).select("velocity").filter(F.col("velocity").isNotNull())
    return cumulative_histogram(velocities, "velocity", VELOCITY_BOUNDS)


# Entry points over a tables folder -------------------------------------------------


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "consumer_log")


def _offsets(spark, tables_dir):
    return read_table(spark, tables_dir, "offset_samples")


def outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_counts(_log(spark, tables_dir))


def latency_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_histogram(_log(spark, tables_dir))


def latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_quantiles(_log(spark, tables_dir))


def processing_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processing_rate(_log(spark, tables_dir))


def partition_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_lag(_offsets(spark, tables_dir)).select(
        *L.SERIES, "sample_ts", "end_offset", "committed_offset", "lag"
    )


def sustained_lag_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sustained_lag_alert(_offsets(spark, tables_dir))


def lag_breach_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.breach_episodes(_offsets(spark, tables_dir))


def fraud_score_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_score_histogram(spread(read_table(spark, tables_dir, "bronze_files")))


def velocity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return velocity_histogram(spread(read_table(spark, tables_dir, "bronze_files")))


# Equivalent SQL (DuckDB) over the consumer_log and offset_samples tables.

OUTCOME_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM consumer_log)
SELECT 'processed' AS metric, 'success' AS label, CAST(COUNT(*) AS BIGINT) AS events
FROM l WHERE status = 'success' HAVING COUNT(*) > 0
UNION ALL
SELECT 'failed', error_type, CAST(COUNT(*) AS BIGINT) FROM l WHERE status = 'failed' GROUP BY error_type
UNION ALL
SELECT 'upload_error', upload_error, CAST(COUNT(*) AS BIGINT)
FROM l WHERE upload_error IS NOT NULL GROUP BY upload_error
UNION ALL
SELECT 'dead_letter', NULL, CAST(COUNT(*) AS BIGINT) FROM l WHERE upload_prefix = 'dlq' HAVING COUNT(*) > 0
"""

LATENCY_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) processing_seconds, upload_seconds FROM consumer_log),
v AS (
  SELECT 'processing' AS metric, processing_seconds AS x FROM l WHERE processing_seconds IS NOT NULL
  UNION ALL
  SELECT 'upload', upload_seconds FROM l WHERE upload_seconds IS NOT NULL
),
b AS (
  SELECT metric, bound, CAST(CASE WHEN bound = '+Inf' THEN 'Infinity' ELSE bound END AS DOUBLE) AS lim
  FROM (VALUES
    ('processing', '0.01'), ('processing', '0.05'), ('processing', '0.1'), ('processing', '0.5'),
    ('processing', '1.0'), ('processing', '5.0'), ('processing', '+Inf'),
    ('upload', '0.005'), ('upload', '0.01'), ('upload', '0.025'), ('upload', '0.05'), ('upload', '0.075'),
    ('upload', '0.1'), ('upload', '0.25'), ('upload', '0.5'), ('upload', '0.75'), ('upload', '1.0'),
    ('upload', '2.5'), ('upload', '5.0'), ('upload', '7.5'), ('upload', '10.0'), ('upload', '+Inf')
  ) t(metric, bound)
)
SELECT b.metric, b.bound,
       CAST(SUM(CASE WHEN v.x <= b.lim THEN 1 ELSE 0 END) AS BIGINT) AS events,
       SUM(v.x) AS value_sum
FROM b JOIN v ON v.metric = b.metric
GROUP BY b.metric, b.bound
"""

PROCESSING_RATE_SQL = """
WITH l AS (SELECT DISTINCT log_id, epoch_us(logged_at) AS us FROM consumer_log WHERE status = 'success'),
starts AS (SELECT DISTINCT (CAST(floor(us / 30000000) AS BIGINT) - k) * 30000000 AS ws FROM l, range(0, 10) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       CAST(COUNT(*) AS BIGINT) AS events, COUNT(*) / 300.0 AS rate
FROM starts JOIN l ON l.us >= ws AND l.us < ws + 300000000
GROUP BY ws
"""

PARTITION_LAG_SQL = """
SELECT topic, "partition", consumer_group, sample_ts, end_offset, committed_offset,
       end_offset - committed_offset AS lag
FROM offset_samples
QUALIFY row_number() OVER (PARTITION BY topic, "partition", consumer_group ORDER BY sample_ts DESC) = 1
"""

_LAG_RUNS_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", consumer_group, sample_ts, end_offset, committed_offset FROM offset_samples),
m AS (SELECT *, end_offset - committed_offset AS lag,
             COALESCE(end_offset - committed_offset > 10000, false) AS breach FROM s),
r AS (SELECT *, SUM(CASE WHEN breach THEN 0 ELSE 1 END) OVER (
        PARTITION BY topic, "partition", consumer_group ORDER BY sample_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m),
b AS (SELECT *, MIN(sample_ts) OVER (PARTITION BY topic, "partition", consumer_group, run) AS breach_start
      FROM r WHERE breach)
"""

SUSTAINED_LAG_ALERT_SQL = _LAG_RUNS_SQL + """
SELECT topic, "partition", consumer_group, sample_ts, lag, breach_start
FROM b WHERE epoch_us(sample_ts) - epoch_us(breach_start) >= 300000000
"""

LAG_BREACH_EPISODES_SQL = _LAG_RUNS_SQL + """
SELECT topic, "partition", consumer_group, MIN(sample_ts) AS start_ts, MAX(sample_ts) AS end_ts,
       CAST(COUNT(*) AS BIGINT) AS samples, MAX(lag) AS peak_lag,
       epoch_us(MAX(sample_ts)) - epoch_us(MIN(sample_ts)) >= 300000000 AS fired
FROM b GROUP BY topic, "partition", consumer_group, run
"""
