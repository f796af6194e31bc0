"""Reports over the sf0.01 tables against plain-Python recomputations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from brute import event_time_us, validate
from txnlake.plans import ingest as I
from txnlake.plans import monitoring as M
from txnlake.plans import silver as Sv

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return I.enrich_events_job(spark, sf001).collect()


@pytest.fixture(scope="module")
def first_copies(enriched):
    first = {}
    for r in sorted(enriched, key=lambda r: r.seq):
        first.setdefault(r.event_id, r)
    return list(first.values())


def test_raw_to_gold(spark, sf001, first_copies):
    want = defaultdict(lambda: [0.0, 0, 0.0, 0])
    for r in first_copies:
        w = want[r.country]
        w[0] += r.amount
        w[1] += 1
        w[2] += r.fraud_score
        w[3] += r.amount >= 300
    got = {r.country: r for r in I.raw_to_gold_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for c, (total, n, score, high) in want.items():
        assert got[c].total_amount == pytest.approx(total) and got[c].transaction_count == n
        assert got[c].avg_risk_score == pytest.approx(score / n) and got[c].high_value_count == high


def test_top_alerted_users(spark, sf001, first_copies):
    alerts, events = Counter(), Counter()
    for r in first_copies:
        events[r.user_id] += 1
        alerts[r.user_id] += r.fraud_score >= 0.8
    ranked = sorted((u for u in alerts if alerts[u] > 0), key=lambda u: (-alerts[u], u.encode("utf-8")))[:20]
    got = I.top_alerted_users_job(spark, sf001).orderBy("rank").collect()
    assert [(r.rank, r.user_id, r.alerts, r.events) for r in got] == [
        (i + 1, u, alerts[u], events[u]) for i, u in enumerate(ranked)
    ]


def test_country_device_alert_rates(spark, sf001, first_copies):
    want = Counter((r.country, r.device_type) for r in first_copies)
    hits = Counter((r.country, r.device_type) for r in first_copies if r.fraud_score >= 0.8)
    got = {(r.country, r.device_type): r for r in I.country_device_alert_rates_job(spark, sf001).collect()}
    assert {k: (v.events, v.alerts) for k, v in got.items()} == {k: (n, hits[k]) for k, n in want.items()}


def test_user_velocity_profile(spark, sf001, enriched):
    by_user = defaultdict(list)
    for r in enriched:
        by_user[r.user_id].append(r)
    got = {r.user_id: r for r in I.user_velocity_profile_job(spark, sf001).collect()}
    assert set(got) == set(by_user)
    for u, rows in by_user.items():
        g = got[u]
        assert (g.events, g.max_velocity) == (len(rows), max(r.velocity for r in rows))
        assert g.high_velocity_events == sum(r.velocity > 5 for r in rows)
        assert (g.first_event_time, g.last_event_time) == (min(r.event_time for r in rows), max(r.event_time for r in rows))


def test_late_arrivals_and_dimensions(spark, sf001):
    t = pq.read_table(f"{sf001}/raw_events.parquet").to_pylist()
    late = defaultdict(lambda: [0, 0, 0, None])
    dims = Counter()
    for r in t:
        status, obj = validate(r["value"])
        if status != "valid":
            continue
        dims[("country", obj["country"])] += 1
        dims[("device_type", obj["device_type"])] += 1
        broker = r["broker_ts"]
        epoch_us = (broker - EPOCH) // timedelta(microseconds=1)
        event_us, parsed = event_time_us(obj["timestamp"], epoch_us)
        if not parsed:
            continue
        lateness = epoch_us - event_us
        w = late[broker.date()]
        w[0] += 1
        w[1] += lateness > 600_000_000
        w[2] += lateness < 0
        w[3] = lateness if w[3] is None else max(w[3], lateness)
    got = {r.arrival_date: (r.events, r.late_events, r.ahead_events, r.max_lateness_seconds) for r in I.late_arrivals_job(spark, sf001).collect()}
    assert got == {d: (a, b, c, m / 1e6) for d, (a, b, c, m) in late.items()}
    got_dims = {(r.dimension, r.value): r.events for r in I.events_by_dimension_job(spark, sf001).collect()}
    assert got_dims == dict(dims)


def test_duplicate_deliveries(spark, sf001):
    t = pq.read_table(f"{sf001}/raw_events.parquet").to_pylist()
    copies = defaultdict(list)
    for r in t:
        status, obj = validate(r["value"])
        if status == "valid":
            copies[obj["event_id"]].append((r["seq"], bytes(r["value"])))
    want = {k: (len(v), min(s for s, _ in v), max(s for s, _ in v), len({p for _, p in v})) for k, v in copies.items() if len(v) > 1}
    got = {r.event_id: (r.copies, r.first_seq, r.last_seq, r.distinct_payloads) for r in I.duplicate_deliveries_job(spark, sf001).collect()}
    assert got == want


def test_silver_compaction(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_events.parquet")
    rows = [r for r in silver.collect() if r.event_id is not None]
    best = {}
    for r in rows:
        key = (r.run_date, r.risk_score is None, r.risk_score if r.risk_score is not None else 0.0)
        if r.event_id not in best or key < best[r.event_id][0]:
            best[r.event_id] = (key, r)
    got = {r.event_id: r for r in Sv.silver_compaction(silver).collect()}
    assert set(got) == set(best)
    for k, (key, _) in best.items():
        g = got[k]
        assert (g.run_date, g.risk_score is None, g.risk_score if g.risk_score is not None else 0.0) == key


def test_score_histograms(spark, sf001):
    from txnlake.sources import bronze as B

    scanned = B.scan_bronze_json(spark.read.parquet(f"{sf001}/bronze_files.parquet")).collect()
    scores = [r.fraud_score for r in scanned if r.fraud_score is not None and r.fraud_score == r.fraud_score]
    got = {r.bound: (r.events, r.value_sum) for r in M.fraud_score_histogram_job(spark, sf001).collect()}
    for b in M.FRAUD_SCORE_BOUNDS:
        assert got[repr(float(b))][0] == sum(s <= b for s in scores)
    assert got["+Inf"][0] == len(scores) and got["+Inf"][1] == pytest.approx(sum(scores))
    vel = [r.velocity for r in scanned if r.velocity is not None]
    gv = {r.bound: r.events for r in M.velocity_histogram_job(spark, sf001).collect()}
    assert gv == {**{repr(float(b)): sum(v <= b for v in vel) for b in M.VELOCITY_BOUNDS}, "+Inf": len(vel)}


def test_latency_quantiles_rank_bound(spark, sf001):
    log = pq.read_table(f"{sf001}/consumer_log.parquet").to_pylist()
    values = defaultdict(dict)
    for r in log:
        if r["processing_seconds"] is not None:
            values[r["kafka_partition"]][r["log_id"]] = r["processing_seconds"]
    got = {r.kafka_partition: r for r in M.latency_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(values)
    for part, by_id in values.items():
        xs = sorted(by_id.values())
        n = len(xs)
        for q, v in ((0.5, got[part].p50), (0.95, got[part].p95), (0.99, got[part].p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
