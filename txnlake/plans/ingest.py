"""Batch ingest of the payment topic: decode, validate, velocity, scoring.

Raw records are ``(seq, value, broker_ts)``: the arrival number, the payload
bytes and the arrival time, as a Kafka source or a Parquet replay provides
them. Validation is pure column expressions; velocity is one exchange on
(user, time bucket); deduplication is one exchange on event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions import json_rules as J
from txnlake.functions import scoring as S
from txnlake.functions.timeparse import micros, parse_iso_utc, utc_date
from txnlake.operators.partitioning import spread
from txnlake.operators.projection import fence
from txnlake.operators.sessions import sessions
from txnlake.operators.velocity import DEFAULT_BUCKET_US, floor_div, trailing_count
from txnlake.session import new_run_dir, read_table

WINDOW_US = S.WINDOW_MINUTES * 60 * 1_000_000


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw_events table, spread over the cluster for parsing."""
    return spread(read_table(spark, tables_dir, "raw_events").select("seq", "value", "broker_ts"))


def validate(raw: DataFrame, country_max: int | None = J.COUNTRY_MAX_CHARS) -> DataFrame:
    """Every raw record with ``status`` (valid, unknown, json_decode or
    schema_validation), ``reasons`` (one code per broken rule), a boolean
    ``rule_<name>`` per schema rule, and the six fields, which are set only
    on valid rows. ``country_max`` None accepts country names of any length."""
    staged = raw.withColumn("_utf8", J.is_utf8(F.col("value")))
    staged = staged.withColumn("_parsed", J.decode_payload(F.col("value"), F.col("_utf8")))
    staged = staged.withColumn("outcome", J.decode_outcome(F.col("_utf8"), F.col("_parsed")))
    staged = staged.withColumn("_obj", J.as_object(F.col("_parsed")))
    for stage in J.raw_event_parts(F.col("_obj")):
        staged = staged.withColumns(stage)
    checks = J.raw_event_checks(F.col("_parsed"), F.col("_obj"), country_max)
    staged = staged.withColumns({f"rule_{name}": expr for name, expr in checks.items()})
    broken = F.array_compact(
        F.array(
            F.when(F.col("outcome") == "unknown", F.lit("not_utf8")),
            F.when(F.col("outcome") == "json_decode", F.lit("not_json")),
            *[F.when(F.col(f"rule_{name}"), F.lit(name)) for name in checks],
        )
    )
    status = (
        F.when(F.col("outcome") != "decoded", F.col("outcome"))
        .when(F.size(F.col("reasons")) > 0, F.lit("schema_validation"))
        .otherwise(F.lit("valid"))
    )
    staged = staged.withColumn("reasons", broken).withColumn("status", status)
    valid = F.col("status") == "valid"
    staged = staged.withColumns({n: F.when(valid, F.col(f"_v_{n}")) for n in J.RAW_EVENT_FIELDS})
    rules = [f"rule_{name}" for name in checks]
    return fence(staged, raw.columns, ["outcome", "status", "reasons", *J.RAW_EVENT_FIELDS, *rules])


def decode_records(raw: DataFrame) -> DataFrame:
    staged = raw.withColumn("_utf8", J.is_utf8(F.col("value")))
    staged = staged.withColumn("_parsed", J.decode_payload(F.col("value"), F.col("_utf8")))
    return staged.select("seq", J.decode_outcome(F.col("_utf8"), F.col("_parsed")).alias("outcome"))


def validate_raw_events(raw: DataFrame) -> DataFrame:
    return validate(raw).select("seq", "status", *J.RAW_EVENT_FIELDS)


def dead_letters(raw: DataFrame) -> DataFrame:
    """Every rejected record with its payload bytes and reasons."""
    return (
        validate(raw)
        .filter(F.col("status") != "valid")
        .select("seq", "status", F.col("value").alias("payload"), "reasons")
    )


def dead_letter_reasons(raw: DataFrame) -> DataFrame:
    """Records per broken rule, every rule listed (zero included)."""
    v = validate(raw)
    counts = [
        F.count_if(F.col("outcome") == "unknown").alias("not_utf8"),
        F.count_if(F.col("outcome") == "json_decode").alias("not_json"),
    ] + [F.count_if(F.col(f"rule_{name}")).alias(name) for name in J.RAW_RULES[2:]]
    wide = v.agg(*counts)
    return wide.unpivot([], list(J.RAW_RULES), "rule", "records").select(
        "rule", F.col("records").cast("long")
    )


def with_event_time(validated: DataFrame) -> DataFrame:
    """Add ``parsed_time`` (the payload timestamp when it is an ISO-8601
    date-time) and ``event_time`` (that, else the arrival time); both are null
    on invalid rows."""
    parsed_time = parse_iso_utc(F.col("timestamp"))
    return validated.withColumns(
        {
            "parsed_time": parsed_time,
            "event_time": F.when(
                F.col("status") == "valid", F.coalesce(parsed_time, F.col("broker_ts"))
            ),
        }
    )


def valid_events(raw: DataFrame, country_max: int | None = J.COUNTRY_MAX_CHARS) -> DataFrame:
    """Valid records with ``event_time`` (ISO timestamp, else arrival time)."""
    v = with_event_time(validate(raw, country_max)).filter(F.col("status") == "valid")
    return v.select(
        "seq", "value", "broker_ts", *J.RAW_EVENT_FIELDS, "parsed_time", "event_time"
    )


def with_velocity(valid: DataFrame, bucket_us: int = DEFAULT_BUCKET_US, window_us: int = WINDOW_US) -> DataFrame:
    """Add ``velocity``: the user's events in the trailing window."""
    timed = valid.withColumn("_us", micros(F.col("event_time")))
    return trailing_count(timed, "user_id", "_us", "seq", window_us, max(bucket_us, window_us)).drop("_us")


def velocity_10min(raw: DataFrame) -> DataFrame:
    return with_velocity(valid_events(raw)).select("seq", "user_id", "event_time", "velocity")


def enrich(
    raw: DataFrame, processed_at=None, velocity_threshold: int = S.VELOCITY_THRESHOLD, window_us: int = WINDOW_US
) -> DataFrame:
    """Valid events with velocity, rule score and reason, risk label and the
    high-value flag. ``processed_at`` defaults to the query's current time.

    Threshold and window are those of the deployment; the functions below pass
    them on as ``rules``, and the streams take the same two."""
    scored = with_velocity(valid_events(raw), window_us=window_us)
    score, reason = S.rule_fraud_score(F.col("amount"), F.col("velocity"), velocity_threshold, window_us / 60_000_000)
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return scored.select(
        "seq",
        *J.RAW_EVENT_FIELDS,
        "event_time",
        "broker_ts",
        "value",
        "velocity",
        score.alias("fraud_score"),
        reason.alias("fraud_reason"),
        score.alias("risk_score"),
        S.risk_label(score).alias("risk_label"),
        S.high_value(F.col("amount")).alias("is_high_value"),
        stamp.alias("processed_at"),
    )


ENRICHED_COLUMNS = (
    "seq", "event_id", "user_id", "amount", "device_type", "country", "timestamp", "event_time",
    "velocity", "fraud_score", "fraud_reason", "risk_score", "risk_label", "is_high_value",
    "processed_at",
)


def enrich_events(raw: DataFrame, **rules: int) -> DataFrame:
    return enrich(raw, **rules).select(*ENRICHED_COLUMNS)


def rule_fraud_score(raw: DataFrame, **rules: int) -> DataFrame:
    return enrich(raw, **rules).select("seq", "velocity", "fraud_score", "fraud_reason")


def blended_fraud_score(raw: DataFrame) -> DataFrame:
    v = with_velocity(valid_events(raw))
    return v.select("seq", S.blended_fraud_score(F.col("amount"), F.col("velocity")).alias("blended_score"))


def fraud_alerts(raw: DataFrame, threshold: float = S.ALERT_THRESHOLD, **rules: int) -> DataFrame:
    return (
        enrich(raw, **rules)
        .filter(F.col("fraud_score") >= F.lit(threshold))
        .select("seq", "event_id", "user_id", "velocity", "fraud_score")
    )


def keep_one(df: DataFrame, key: str, order: str, keep: str = "first") -> DataFrame:
    """One row per ``key``: smallest ``order`` (keep=first) or largest (last).

    One exchange on ``key`` and a sort; a key's copies are few (redeliveries),
    so no group grows with the data."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    direction = F.col(order).asc() if keep == "first" else F.col(order).desc()
    w = Window.partitionBy(key).orderBy(direction)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def user_session_velocity(raw: DataFrame, gap_us: int = WINDOW_US) -> DataFrame:
    """Each user's payments as bursts: a pause of more than ten minutes starts a
    new one. Payments count once per event id, by first arrival."""
    events = keep_one(valid_events(raw).select("event_id", "seq", "user_id", "event_time"), "event_id", "seq")
    bursts = sessions(events.withColumn("_us", micros(F.col("event_time"))), "user_id", "_us", gap_us)
    return bursts.select(
        "user_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        F.col("events").alias("payments"),
        ((F.col("end_us") - F.col("start_us")) / F.lit(1_000_000.0)).alias("span_seconds"),
    )


AMOUNT_SHARES = (50, 90, 95, 99)


def amount_distribution(raw: DataFrame) -> DataFrame:
    """Exact amount quantiles per country and device, to set a market's
    high-value cutoff. Payments count once per event id, by first arrival; a
    quantile is the smallest amount that so many percent do not exceed.

    Amounts are counted before they are ordered, so a large market moves one
    row per different amount."""
    group = ["country", "device_type"]
    events = keep_one(valid_events(raw).select("event_id", "seq", "amount", *group), "event_id", "seq")
    counted = events.groupBy(*group, "amount").agg(F.count(F.lit(1)).alias("n"))
    market = Window.partitionBy(*group)
    upto = market.orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumns({"_upto": F.sum("n").over(upto), "_all": F.sum("n").over(market)})
    quantiles = [F.min(F.when(100 * F.col("_upto") >= q * F.col("_all"), F.col("amount"))).alias(f"p{q}") for q in AMOUNT_SHARES]
    return ranked.groupBy(*group).agg(F.sum("n").alias("payments"), *quantiles, F.max("amount").alias("max_amount"))


def dedup_events(raw: DataFrame, keep: str = "first") -> DataFrame:
    """event_id, the kept seq and the number of valid copies, per event id."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min("seq") if keep == "first" else F.max("seq")
    return (
        valid_events(raw)
        .groupBy("event_id")
        .agg(pick.alias("seq"), F.count(F.lit(1)).alias("copies"))
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    return (
        valid_events(raw)
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.countDistinct("value").alias("distinct_payloads"),
        )
        .filter(F.col("copies") >= 2)
    )


def unique_enriched(raw: DataFrame, **rules: int) -> DataFrame:
    """Enriched events kept once per event id (first arrival); velocity still
    counts every valid copy."""
    return keep_one(enrich(raw, **rules), "event_id", "seq", "first")


def raw_to_gold(raw: DataFrame, **rules: int) -> DataFrame:
    """Per country: money, events, mean fraud score and high-value payments."""
    return unique_enriched(raw, **rules).groupBy("country").agg(
        F.sum("amount").alias("total_amount"),
        F.count("event_id").alias("transaction_count"),
        F.avg("fraud_score").alias("avg_risk_score"),
        F.count_if(F.col("amount") >= F.lit(S.HIGH_VALUE_CUTOFF)).alias("high_value_count"),
    )


def top_alerted_users(raw: DataFrame, top: int = 20, threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """The ``top`` users by alert count (ties by user id), for review."""
    per_user = (
        unique_enriched(raw)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("fraud_score") >= F.lit(threshold)).alias("alerts"),
            F.count(F.lit(1)).alias("events"),
        )
        .filter(F.col("alerts") > 0)
    )
    leaders = per_user.orderBy(F.col("alerts").desc(), F.col("user_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("user_id").asc()))
    return leaders.select(rank.alias("rank"), "user_id", "alerts", "events")


def country_device_alert_rates(raw: DataFrame, threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    return (
        unique_enriched(raw)
        .groupBy("country", "device_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("fraud_score") >= F.lit(threshold)).alias("alerts"),
        )
        .withColumn("alert_rate", F.col("alerts") / F.col("events"))
    )


def user_velocity_profile(raw: DataFrame) -> DataFrame:
    return (
        with_velocity(valid_events(raw))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("velocity").alias("max_velocity"),
            F.count_if(F.col("velocity") > F.lit(S.VELOCITY_THRESHOLD)).alias("high_velocity_events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def late_arrivals(raw: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per arrival day: events with a parsable event time, how many trail
    arrival by more than ``late_after_seconds``, how many are ahead, and the
    largest lateness in seconds."""
    v = valid_events(raw).filter(F.col("parsed_time").isNotNull())
    lateness_us = micros(F.col("broker_ts")) - micros(F.col("parsed_time"))
    return (
        v.select(utc_date(F.col("broker_ts")).alias("arrival_date"), lateness_us.alias("_late"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_late") > F.lit(late_after_seconds * 1_000_000)).alias("late_events"),
            F.count_if(F.col("_late") < 0).alias("ahead_events"),
            (F.max("_late") / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
        )
    )


def approx_active_users(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct paying users per arrival day and country, by HyperLogLog++:
    fixed memory per group however many users there are."""
    return (
        valid_events(raw)
        .groupBy(utc_date(F.col("broker_ts")).alias("arrival_date"), "country")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def events_by_dimension(raw: DataFrame) -> DataFrame:
    """Valid records per country and, separately, per device type, from one
    scan and one aggregation."""
    pairs = F.explode(
        F.array(
            F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
            F.struct(F.lit("device_type").alias("dimension"), F.col("device_type").alias("value")),
        )
    )
    return (
        valid_events(raw)
        .select(pairs.alias("p"))
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


# Entry points over a tables folder -------------------------------------------------


def _on_raw(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(raw_events(spark, tables_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run {fn.__name__} over the raw_events table of ``tables_dir``."
    return run


decode_records_job = _on_raw(decode_records)
validate_raw_events_job = _on_raw(validate_raw_events)


def write_dead_letters(raw: DataFrame, path: str) -> DataFrame:
    """Write every rejected record (payload bytes and reasons) as Parquet at
    ``path``, replacing what was there, and return the set as written."""
    dead_letters(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the dead-letter set of the raw_events table under a fresh run folder."""
    return write_dead_letters(raw_events(spark, tables_dir), f"{new_run_dir(spark, 'dead_letters')}/dlq")


dead_letter_reasons_job = _on_raw(dead_letter_reasons)
amount_distribution_job = _on_raw(amount_distribution)
user_session_velocity_job = _on_raw(user_session_velocity)
velocity_10min_job = _on_raw(velocity_10min)
enrich_events_job = _on_raw(enrich_events)
rule_fraud_score_job = _on_raw(rule_fraud_score)
blended_fraud_score_job = _on_raw(blended_fraud_score)
fraud_alerts_job = _on_raw(fraud_alerts)
dedup_events_job = _on_raw(dedup_events)
duplicate_deliveries_job = _on_raw(duplicate_deliveries)
raw_to_gold_job = _on_raw(raw_to_gold)
top_alerted_users_job = _on_raw(top_alerted_users)
country_device_alert_rates_job = _on_raw(country_device_alert_rates)
user_velocity_profile_job = _on_raw(user_velocity_profile)
late_arrivals_job = _on_raw(late_arrivals)
approx_active_users_job = _on_raw(approx_active_users)
events_by_dimension_job = _on_raw(events_by_dimension)


def hourly_alert_counts(raw: DataFrame, threshold: float = S.ALERT_THRESHOLD) -> DataFrame:
    """Fraud alerts per country and event-time hour over every valid record:
    the batch view of the hourly alert stream, complete regardless of lateness."""
    hour_us = 3_600_000_000
    alerts = enrich(raw).filter(F.col("fraud_score") >= F.lit(threshold))
    start = F.timestamp_micros(floor_div(micros(F.col("event_time")), hour_us) * F.lit(hour_us))
    return (
        alerts.groupBy(start.alias("window_start"), "country")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        .select("window_start", "window_end", "country", "alerts")
    )


def redelivery_score_drift(raw: DataFrame) -> DataFrame:
    """For every event delivered more than once: the score of its first copy
    and the highest score of any copy. Rescoring a redelivery counts the
    earlier copy in its velocity, so later copies can cross the alert line."""
    scored = enrich(raw)
    return (
        scored.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("fraud_score", "seq").alias("first_score"),
            F.max("fraud_score").alias("max_score"),
        )
        .filter(F.col("copies") >= 2)
        .withColumn(
            "alert_added",
            (F.col("first_score") < F.lit(S.ALERT_THRESHOLD)) & (F.col("max_score") >= F.lit(S.ALERT_THRESHOLD)),
        )
    )


def daily_rejection_rate(raw: DataFrame) -> DataFrame:
    """Per arrival day: records, rejects by class and the reject rate, to watch
    producer quality over time."""
    v = validate(raw)
    return (
        v.groupBy(utc_date(F.col("broker_ts")).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("status") == "unknown").alias("unknown"),
            F.count_if(F.col("status") == "json_decode").alias("json_decode"),
            F.count_if(F.col("status") == "schema_validation").alias("schema_validation"),
        )
        .withColumn(
            "reject_rate",
            (F.col("unknown") + F.col("json_decode") + F.col("schema_validation")) / F.col("records"),
        )
    )


hourly_alert_counts_job = _on_raw(hourly_alert_counts)
redelivery_score_drift_job = _on_raw(redelivery_score_drift)
daily_rejection_rate_job = _on_raw(daily_rejection_rate)
