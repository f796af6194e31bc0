"""Property tests on generated payment records (all made up for the tests)."""

import json
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import velocities
from txnlake.plans import ingest as I

BASE = datetime(2026, 3, 31, 23, 30, tzinfo=timezone.utc)
WINDOW_US = 600_000_000

# Offsets cluster on multiples of five minutes so ties and exact window edges are common.
offsets = st.one_of(
    st.integers(min_value=0, max_value=48).map(lambda k: k * 150_000_000),
    st.integers(min_value=0, max_value=7_200_000_000),
)
events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c "]), offsets, st.booleans(), st.booleans()),
    min_size=1,
    max_size=60,
)


def _raw(spark, evs):
    rows = []
    for seq, (user, off, valid, junk_time) in enumerate(evs, start=1):
        t = BASE + timedelta(microseconds=off)
        stamp = "not a time" if junk_time else t.strftime("%Y-%m-%dT%H:%M:%S.%f")
        payload = {"event_id": f"e{seq % 7}", "user_id": user, "amount": 5.0, "device_type": "web",
                   "country": "USA", "timestamp": stamp}
        if not valid:
            payload["device_type"] = "desktop"
        rows.append((seq, bytearray(json.dumps(payload).encode()), t))
    return spark.createDataFrame(rows, "seq long, value binary, broker_ts timestamp")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events)
def test_velocity_equals_brute_force(spark, evs):
    raw = _raw(spark, evs)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    valid = [
        (seq, user, ((BASE + timedelta(microseconds=off)) - epoch) // timedelta(microseconds=1))
        for seq, (user, off, ok, _) in enumerate(evs, start=1)
        if ok
    ]
    want = velocities(valid, WINDOW_US)
    got = {r.seq: r.velocity for r in I.velocity_10min(raw).collect()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, keep=st.sampled_from(["first", "last"]))
def test_dedup_is_idempotent_and_partitions_records(spark, evs, keep):
    raw = _raw(spark, evs)
    kept = I.dedup_events(raw, keep).collect()
    valid_ids = [f"e{seq % 7}" for seq, (_, _, ok, _) in enumerate(evs, start=1) if ok]
    assert sorted(r.event_id for r in kept) == sorted(set(valid_ids))
    assert sum(r.copies for r in kept) == len(valid_ids)
    again = I.dedup_events(raw.join(spark.createDataFrame([(r.seq,) for r in kept], "seq long"), "seq"), keep)
    assert sorted((r.event_id, r.seq) for r in again.collect()) == sorted((r.event_id, r.seq) for r in kept)
    dead = {r.seq for r in I.dead_letters(raw).collect()}
    enriched = {r.seq for r in I.enrich_events(raw).collect()}
    assert dead.isdisjoint(enriched) and dead | enriched == set(range(1, len(evs) + 1))
