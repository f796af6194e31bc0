"""Streaming jobs: restart from the checkpoint, no repeats, stream equals batch."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from txnlake.operators import lag as L
from txnlake.plans import ingest as I
from txnlake.streaming import gold as SG
from txnlake.streaming import ingest as SI
from txnlake.streaming import lag as SL
from txnlake.streaming import worklist as SW
from txnlake.streaming.sources import raw_file_stream, table_stream
from txnlake.streaming.start import start
from txnlake.streaming.velocity import USER_GROUPS

BASE = datetime(2026, 3, 31, 23, 0, tzinfo=timezone.utc)


def _raw_rows():
    """Made-up payments: two users crossing an hour and a day boundary, one
    redelivery, one late event and a few rejects."""
    rows = []
    seq = 0

    def add(payload, arrival):
        nonlocal seq
        seq += 1
        value = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
        rows.append((seq, None, bytearray(value), arrival))

    for i in range(40):
        t = BASE + timedelta(minutes=3 * i)
        for user in ("hot", "cold") if i % 4 == 0 else ("hot",):
            add({"event_id": f"{user}-{i}", "user_id": user, "amount": 10.0 * i, "device_type": "web",
                 "country": "USA", "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S")}, t)
        if i == 10:
            add(b"{broken", t)
            add({"event_id": "", "user_id": "hot"}, t)
    late_t = BASE + timedelta(minutes=20)
    add({"event_id": "late", "user_id": "hot", "amount": 1.0, "device_type": "web", "country": "USA",
         "timestamp": late_t.strftime("%Y-%m-%dT%H:%M:%S")}, BASE + timedelta(hours=3))
    add(bytes(rows[5][2]), BASE + timedelta(hours=3))
    return rows


def _stage(spark, rows, dest, parts):
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        df = spark.createDataFrame(chunk, "seq long, msg_key string, value binary, broker_ts timestamp")
        df.coalesce(1).write.parquet(f"{dest}/slice={i:03d}")


def _brute_stream_velocity(spark, rows):
    valid = I.valid_events(spark.createDataFrame(rows, "seq long, msg_key string, value binary, broker_ts timestamp")).collect()
    out, seen = {}, {}
    for r in sorted(valid, key=lambda r: r.seq):
        lst = seen.setdefault(r.user_id, [])
        lst.append(r.event_time)
        out[r.seq] = sum(1 for t in lst if r.event_time - timedelta(minutes=10) < t <= r.event_time)
    return out


def test_stream_ingest_survives_restart(spark, scratch):
    rows = _raw_rows()
    src = f"{scratch}/src"
    half = len(rows) // 2
    _stage(spark, rows[:half], f"{src}/a", 2)

    def stream():
        return raw_file_stream(spark, f"{src}/*/*", files_per_trigger=1)

    SI.start_stream_ingest(stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _stage(spark, rows[half:], f"{src}/b", 2)
    SI.start_stream_ingest(stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    SI.start_stream_ingest(stream(), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = SI.read_ingest_outcome(spark, f"{scratch}/out").collect()
    assert sorted(r.seq for r in got) == [r[0] for r in rows]
    dead = {r.seq for r in got if r.outcome == "dead_letter"}
    assert len(dead) == 2
    want = _brute_stream_velocity(spark, rows)
    assert {r.seq: r.velocity for r in got if r.outcome == "enriched"} == want


def test_velocity_stream_equals_batch_when_in_order(spark, scratch):
    rows = [r for r in _raw_rows() if r[3] < BASE + timedelta(hours=3)]
    _stage(spark, rows, f"{scratch}/src", 3)
    SG.start_velocity_stream(raw_file_stream(spark, f"{scratch}/src/*", 1), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {r.seq: r.velocity for r in spark.read.parquet(f"{scratch}/out").collect()}
    raw = spark.createDataFrame(rows, "seq long, msg_key string, value binary, broker_ts timestamp")
    assert got == {r.seq: r.velocity for r in I.velocity_10min(raw).collect()}


def test_lag_monitor_matches_batch_alert(spark, sf001, scratch):
    samples = spark.read.parquet(f"{sf001}/offset_samples.parquet")
    days = [r[0] for r in samples.select(F.to_date("sample_ts")).distinct().orderBy(1).collect()]
    for i, day in enumerate(days):
        samples.filter(F.to_date("sample_ts") == day).coalesce(1).write.parquet(f"{scratch}/src/d={i:03d}")
    schema = "topic string, partition int, consumer_group string, sample_ts timestamp, end_offset bigint, committed_offset bigint"
    SL.start_lag_monitor(table_stream(spark, f"{scratch}/src/*", schema, 2), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in L.sustained_lag_alert(samples).collect())
    assert got == want


def test_replayed_batch_leaves_no_duplicates(spark, scratch):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, "seq long, msg_key string, value binary, broker_ts timestamp").drop("msg_key")
    batch = I.with_event_time(I.validate(raw)).withColumn("velocity", F.lit(1).cast("long"))
    batch = batch.select(*[c.split()[0] for c in SI.STREAM_SCHEMA.split(", ")]).withColumn("processed_at", F.current_timestamp())
    SI.write_ingest_batch(batch, 7, f"{scratch}/out")
    SI.write_ingest_batch(batch, 7, f"{scratch}/out")
    got = SI.read_ingest_outcome(spark, f"{scratch}/out")
    assert got.count() == len(rows) and got.select("seq").distinct().count() == len(rows)


def test_velocity_stream_boundaries(spark, scratch):
    # Made-up records: one user at microseconds 0, 0, 599999999, 600000000, 600000000, 1200000000.
    offsets = [0, 0, 599_999_999, 600_000_000, 600_000_000, 1_200_000_000]
    rows = []
    for i, off in enumerate(offsets, start=1):
        t = BASE + timedelta(microseconds=off)
        payload = {"event_id": f"e{i}", "user_id": "u", "amount": 1.0, "device_type": "web", "country": "USA",
                   "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.%f")}
        rows.append((i, None, bytearray(json.dumps(payload).encode()), BASE))
    _stage(spark, rows, f"{scratch}/src", 2)
    SG.start_velocity_stream(raw_file_stream(spark, f"{scratch}/src/*", 1), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = [r.velocity for r in spark.read.parquet(f"{scratch}/out").orderBy("seq").collect()]
    assert got == [1, 2, 3, 2, 3, 1]


def test_hourly_alerts_lose_none(spark, scratch):
    # Made-up bursts of payments: one in time, one that arrives hours after its own hour had closed.
    rows = []

    def burst(user, at, arrival):
        for i in range(9):
            payload = {"event_id": f"{user}-{i}", "user_id": user, "amount": 1.0, "device_type": "web", "country": "USA",
                       "timestamp": (at + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S")}
            rows.append((len(rows) + 1, None, bytearray(json.dumps(payload).encode()), arrival))

    for user, at, arrival in (("a", 0, 0), ("b", 5, 5), ("late", 0, 6), ("c", 6, 6)):
        burst(user, BASE + timedelta(hours=at), BASE + timedelta(hours=arrival))
    _stage(spark, rows, f"{scratch}/src", 4)
    SG.start_hourly_alerts_stream(raw_file_stream(spark, f"{scratch}/src/*", 1), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {((r.window_start - BASE.replace(tzinfo=None)).total_seconds() / 3600, r.alerts, r.late_alerts, r.closed) for r in SG.read_hourly_alerts(spark, f"{scratch}/out").collect()}
    assert got == {(0.0, 4, 4, True), (5.0, 4, 0, False), (6.0, 4, 0, False)}


def test_state_written_follows_the_events(spark, scratch):
    # Made-up payments of many users within an hour, then one more payment.
    rows = []
    for i in range(401):
        payload = {"event_id": f"e{i}", "user_id": f"u{i % 400}", "amount": 1.0, "device_type": "web", "country": "USA",
                   "timestamp": (BASE + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S")}
        rows.append((i + 1, None, bytearray(json.dumps(payload).encode()), BASE))
    _stage(spark, rows[:400], f"{scratch}/src/a", 1)
    _stage(spark, rows[400:], f"{scratch}/src/b", 1)
    query = SG.start_velocity_stream(raw_file_stream(spark, f"{scratch}/src/*/*", 1), f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    written = [p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.numInputRows]
    # One entry for each group of users that has events in the hour, however many users it has.
    assert sorted(written) == [1, USER_GROUPS]
    assert spark.read.parquet(f"{scratch}/out").where("seq = 401").first().velocity == 2


def test_worklist_of_open_alerts(spark, scratch):
    # Made-up bursts: the last payments of each are alerts; one is redelivered, some are reviewed before or after they come.
    rows = []
    for user in "ab":
        for i in range(8):
            payload = {"event_id": f"{user}{i}", "user_id": user, "amount": 1.0, "device_type": "web", "country": "USA",
                       "timestamp": (BASE + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S")}
            rows.append((len(rows) + 1, None, bytearray(json.dumps(payload).encode()), BASE))
    rows.append((17, None, rows[0][2], BASE))  # by now a0 would score high, but its first copy did not
    rows.append((18, None, rows[7][2], BASE))
    reviews = [[("b7", "legit"), ("a5", None), ("unknown", "fraud")], [("a6", "fraud"), (None, "fraud"), ("a6", None)]]
    for half in (0, 1):
        _stage(spark, rows[8 * half : 8 + 10 * half], f"{scratch}/raw/{half}", 1)
        spark.createDataFrame(reviews[half], "event_id string, outcome string").write.parquet(f"{scratch}/reviews/{half}")
        SW.start_opening_alerts(raw_file_stream(spark, f"{scratch}/raw/*/*"), f"{scratch}/out", f"{scratch}/opening").awaitTermination()
        closing = table_stream(spark, f"{scratch}/reviews/*", "event_id string, outcome string")
        SW.start_closing_alerts(closing, f"{scratch}/out", f"{scratch}/closing").awaitTermination()
    got = {r.event_id: (r.seq, r.velocity, r.fraud_score) for r in SW.read_open_alerts(spark, f"{scratch}/out").collect()}
    assert got == {"a5": (6, 6, 0.9), "a7": (8, 8, 0.9), "b5": (14, 6, 0.9), "b6": (15, 7, 0.9)}


def test_scored_rows_are_read_back_once(spark, scratch):
    _stage(spark, _raw_rows()[:5], f"{scratch}/src", 1)
    writer = SI.enrich_scored(SI.scored_stream(raw_file_stream(spark, f"{scratch}/src/*"))).writeStream.format("parquet")
    query = start(spark, writer.option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck"), True)
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("from_json(") == 1


def test_only_rejects_carry_their_payload(spark, scratch):
    rows = _raw_rows()
    _stage(spark, rows, f"{scratch}/src", 1)
    kept = []

    def keep(batch, _):
        kept.extend(batch.select("seq", "status", "value").collect())

    writer = SI.scored_stream(raw_file_stream(spark, f"{scratch}/src/*")).writeStream.foreachBatch(keep)
    start(spark, writer.option("checkpointLocation", f"{scratch}/ck"), True).awaitTermination()
    payload = {r[0]: r[2] for r in rows}
    assert len(kept) == len(rows)
    assert all(r.value == (None if r.status == "valid" else payload[r.seq]) for r in kept)
