from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from brute import decode, event_time_us, validate, velocities
from txnlake.plans import ingest as I


def _raw_rows(sf_dir):
    t = pq.read_table(f"{sf_dir}/raw_events.parquet", columns=["seq", "value", "broker_ts"])
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    cols = (t.column(c).to_pylist() for c in ("seq", "value", "broker_ts"))
    return [(seq, value, (ts - epoch) // timedelta(microseconds=1)) for seq, value, ts in zip(*cols)]


@pytest.fixture(scope="module")
def raw_rows(sf001):
    return _raw_rows(sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_decode_and_validation_match_python_json(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = _raw_rows(tables)
    got = {r.seq: r.outcome for r in I.decode_records_job(spark, tables).collect()}
    assert got == {seq: decode(value)[0] for seq, value, _ in rows}
    status = {r.seq: r.status for r in I.validate_raw_events_job(spark, tables).collect()}
    assert status == {seq: validate(value)[0] for seq, value, _ in rows}


def test_validation_matches_schema_rules(spark, sf001, raw_rows):
    got = {r.seq: r for r in I.validate_raw_events_job(spark, sf001).collect()}
    assert len(got) == len(raw_rows)
    for seq, value, _ in raw_rows:
        status, obj = validate(value)
        row = got[seq]
        assert row.status == status, (seq, value)
        if status == "valid":
            assert row.event_id == obj["event_id"]
            assert row.amount == float(obj["amount"])
            assert row.country == obj["country"]
        else:
            assert row.event_id is None and row.amount is None


def test_velocity_matches_brute_force(spark, sf001, raw_rows):
    events = []
    for seq, value, broker_us in raw_rows:
        status, obj = validate(value)
        if status == "valid":
            us, _ = event_time_us(obj["timestamp"], broker_us)
            events.append((seq, obj["user_id"], us))
    want = velocities(events)
    got = {r.seq: r.velocity for r in I.velocity_10min_job(spark, sf001).collect()}
    assert got == want


def test_every_record_lands_once(spark, sf001, raw_rows):
    dead = I.dead_letters_job(spark, sf001).select("seq")
    valid = I.velocity_10min_job(spark, sf001).select("seq")
    both = dead.union(valid)
    assert both.count() == len(raw_rows)
    assert both.distinct().count() == len(raw_rows)
    assert dead.join(valid, "seq").count() == 0


def test_velocity_boundaries(spark):
    # Made-up records: one user at microseconds 0, 0, 599999999, 600000000, 600000000, 1200000000.
    import json

    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    offsets = [0, 0, 599_999_999, 600_000_000, 600_000_000, 1_200_000_000]
    rows = []
    for i, off in enumerate(offsets, start=1):
        ts = datetime.fromtimestamp(base.timestamp() + off / 1e6, tz=timezone.utc)
        payload = {
            "event_id": f"e{i}", "user_id": "u", "amount": 100, "device_type": "web",
            "country": "USA", "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f"),
        }
        rows.append((i, bytearray(json.dumps(payload).encode()), base))
    raw = spark.createDataFrame(rows, "seq long, value binary, broker_ts timestamp")
    got = [r.velocity for r in I.velocity_10min(raw).orderBy("seq").collect()]
    assert got == [1, 2, 3, 2, 3, 1]


def test_velocity_spreads_a_hot_user_over_buckets(spark):
    # Made-up: one user with an event every minute for a day crosses many buckets.
    import json

    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(1, 24 * 60 + 1):
        ts = datetime.fromtimestamp(base.timestamp() + i * 60, tz=timezone.utc)
        payload = {
            "event_id": f"e{i}", "user_id": "hot", "amount": 1, "device_type": "web",
            "country": "USA", "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S"),
        }
        rows.append((i, bytearray(json.dumps(payload).encode()), base))
    raw = spark.createDataFrame(rows, "seq long, value binary, broker_ts timestamp")
    got = {r.seq: r.velocity for r in I.velocity_10min(raw).collect()}
    # events one minute apart: ten in any trailing ten minutes once warmed up
    assert got[1] == 1 and got[5] == 5
    assert all(v == 10 for s, v in got.items() if s >= 10)


def test_added_reports_agree_with_row_level_results(spark, sf001, raw_rows):
    from collections import Counter, defaultdict

    enriched = I.enrich_events_job(spark, sf001).collect()
    want_hours = Counter(
        (r.event_time.replace(minute=0, second=0, microsecond=0), r.country) for r in enriched if r.fraud_score >= 0.8
    )
    got_hours = {(r.window_start, r.country): r.alerts for r in I.hourly_alert_counts_job(spark, sf001).collect()}
    assert got_hours == dict(want_hours)

    by_id = defaultdict(list)
    for r in enriched:
        by_id[r.event_id].append((r.seq, r.fraud_score))
    want_drift = {k: (len(v), min(v)[1], max(s for _, s in v)) for k, v in by_id.items() if len(v) >= 2}
    got_drift = {r.event_id: (r.copies, r.first_score, r.max_score) for r in I.redelivery_score_drift_job(spark, sf001).collect()}
    assert got_drift == want_drift

    statuses = Counter(validate(value)[0] for _, value, _ in raw_rows)
    got = I.daily_rejection_rate_job(spark, sf001).collect()
    assert sum(r.records for r in got) == len(raw_rows)
    assert sum(r.schema_validation for r in got) == statuses["schema_validation"]
    assert sum(r.json_decode for r in got) == statuses["json_decode"]


def test_approx_active_users_within_bounds(spark, sf001):
    from collections import defaultdict

    exact = defaultdict(set)
    for r in I.valid_events(I.raw_events(spark, sf001)).select("broker_ts", "country", "user_id").collect():
        exact[(r.broker_ts.date(), r.country)].add(r.user_id)
    got = {(r.arrival_date, r.country): r.users for r in I.approx_active_users_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        n = len(users)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letter_reasons_match_rule_restatement(spark, data_root, folder):
    from collections import Counter

    from brute import broken_rules

    tables = f"{data_root}/{folder}"
    want = Counter()
    for _, value, _ in _raw_rows(tables):
        want.update(broken_rules(value))
    got = {r.rule: r.records for r in I.dead_letter_reasons_job(spark, tables).collect()}
    assert got == {rule: want.get(rule, 0) for rule in got}
    assert len(got) == 11


def test_amount_quantiles_are_amounts_that_occur(spark, sf001):
    groups, seen = {}, set()
    for r in sorted(I.valid_events(I.raw_events(spark, sf001)).collect(), key=lambda r: r.seq):
        if r.event_id not in seen:
            seen.add(r.event_id)
            groups.setdefault((r.country, r.device_type), []).append(r.amount)
    want = {}
    for key, amounts in groups.items():
        amounts.sort()
        picks = [amounts[-(-q * len(amounts) // 100) - 1] for q in (50, 90, 95, 99)]
        want[key] = (len(amounts), *picks, amounts[-1])
    got = {(r.country, r.device_type): tuple(r)[2:] for r in I.amount_distribution_job(spark, sf001).collect()}
    assert got == want


def test_threshold_and_window_of_a_deployment(spark, sf0001):
    raw = I.raw_events(spark, sf0001)
    hour = 60 * 60 * 1_000_000
    got = {r.seq: r for r in I.enrich_events(raw, velocity_threshold=2, window_us=hour).collect()}
    times = {}
    for r in sorted(got.values(), key=lambda r: (r.event_time, r.seq)):
        seen = times.setdefault(r.user_id, [])
        seen.append(r.event_time.timestamp())
        assert r.velocity == sum(t > seen[-1] - 3_600 for t in seen)
        assert (r.fraud_score == 0.9) == (r.velocity > 2)
        assert r.velocity <= 2 or r.fraud_reason == f"High velocity: {r.velocity} transactions in 60m"
