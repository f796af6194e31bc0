"""Review, correction, session and tuning jobs against plain recomputations,
on the sf0.01 tables and on the small copy with nulls and repeated keys."""

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta

import brute
import duckdb
import pytest

from txnlake.ml import skew
from txnlake.ml.requests import normalize_score_requests_job
from txnlake.plans import corrections, ingest
from txnlake.session import read_table

TEN = timedelta(minutes=10)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def enriched(spark, tables):
    return [r.asDict() for r in ingest.enrich_events_job(spark, tables).collect()]


@pytest.fixture()
def events(enriched):
    kept = {}
    for r in sorted(enriched, key=lambda r: r["seq"]):
        kept.setdefault(r["event_id"], r)
    return list(kept.values())


@pytest.fixture()
def cases(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "event_reviews").collect()]


def outcomes(cases):
    known = [c for c in cases if c["outcome"] is not None and c["event_id"] is not None]
    return {c["event_id"]: c["outcome"] for c in sorted(known, key=lambda c: (c["reviewed_at"], c["case_id"]))}


def test_sessions(spark, tables, events):
    per_user = defaultdict(list)
    for e in events:
        per_user[e["user_id"]].append(e["event_time"])
    want = set()
    for user, times in per_user.items():
        run = []
        for t in [*sorted(times), None]:
            if run and (t is None or t - run[-1] > TEN):
                want.add((user, run[0], run[-1], len(run), (run[-1] - run[0]).total_seconds()))
                run = []
            run.append(t)
    assert {tuple(r) for r in ingest.user_session_velocity_job(spark, tables).collect()} == want


def test_a_gap_of_exactly_ten_minutes_keeps_a_session_across_hours(spark):
    from txnlake.operators.sessions import sessions

    minute = 60_000_000
    times = [55 * minute, 65 * minute, 75 * minute, 85 * minute + 1, 119 * minute, 121 * minute, 400 * minute]
    df = spark.createDataFrame([("u", t) for t in times], "k string, t long")
    got = sorted((r.start_us, r.end_us, r.events) for r in sessions(df, "k", "t").collect())
    assert got == [(times[0], times[2], 3), (times[3], times[3], 1), (times[4], times[5], 2), (times[6], times[6], 1)]


def test_late_events_correct_earlier_scores(spark, tables, enriched, scratch):
    per_user = defaultdict(list)
    for e in enriched:
        per_user[e["user_id"]].append(e)
    want = {}
    for e in enriched:
        missed = sum(
            e["event_time"] - TEN < o["event_time"] < e["event_time"] and o["seq"] > e["seq"] for o in per_user[e["user_id"]]
        )
        if missed:
            live = e["velocity"] - missed
            want[e["seq"]] = (live, e["velocity"], live <= 5 < e["velocity"])
    raw = ingest.raw_events(spark, tables)
    for _ in range(2):
        got = {r.seq: (r.live_velocity, r.final_velocity, r.missed_alert) for r in corrections.correct_scores(raw, scratch).collect()}
        assert got == want
    assert spark.read.parquet(f"{scratch}/corrections").count() == len(want)
    assert spark.read.parquet(f"{scratch}/fraud_alerts").count() == sum(w[2] for w in want.values())


def test_redrive_readmits_full_country_names_once(spark, tables, scratch):
    raw = ingest.raw_events(spark, tables)
    want, stay = {}, set()
    for r in raw.collect():
        status, event = brute.validate(r.value)
        if status == "valid":
            continue
        _, event = brute.decode(r.value)
        country = event.get("country") if isinstance(event, dict) else None
        mended = isinstance(country, str) and len(country) > 3 and brute.validate(
            bytes(r.value).replace(json.dumps(country).encode(), b'"USA"')
        )[0] == "valid"
        if mended:
            want[r.seq] = country
        else:
            stay.add(r.seq)
    for _ in range(2):
        got = corrections.redrive_dead_letters(raw, scratch).collect()
        assert Counter(r.seq for r in got) == Counter(want.keys())
        assert all(r.country == want[r.seq] and r.is_alert == (r.velocity > 5) for r in got)
    left = [r.seq for r in spark.read.parquet(f"{scratch}/dead_letters").collect()]
    assert sorted(left) == sorted(stay)


def test_category_skew_matches_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW silver_events AS SELECT * FROM '{tables}/silver_events.parquet'")
    accepted = normalize_score_requests_job(spark, tables).filter("accepted").select("device_type", "country").toPandas()
    con.register("accepted_requests", accepted)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in skew.training_serving_skew_job(spark, tables).collect()}
    want = {r[:4]: r[4:] for r in con.execute(skew.CATEGORY_SKEW_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
