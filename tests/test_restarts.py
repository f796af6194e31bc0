"""Repeated runs, replays and damaged files; all rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from txnlake.functions import json_rules as J
from txnlake.ml.requests import normalize_score_requests
from txnlake.plans.silver import silver_incremental
from txnlake.streaming import bronze as SB
from txnlake.streaming import ingest as SI
from txnlake.streaming.sources import kafka_seq, table_stream


def objects(spark, first, last):
    rows = []
    for i in range(first, last):
        body = {"event_id": f"e{i}", "user_id": "u", "amount": 1.0, "device_type": "web", "country": "US", "timestamp": "2026-04-01T00:00:00",
                "risk_score": 0.1, "is_high_value": False, "processed_at": "2026-04-01T00:00:00"}
        rows.append((f"bronze/enriched/year=2026/month=04/day=01/e{i}.json", json.dumps(body), dt.datetime(2026, 4, 1), 1))
    return spark.createDataFrame(rows, "path string, body string, last_modified timestamp, size_bytes long")


def test_each_run_of_a_day_returns_its_own_rows(spark, scratch):
    paths, day = (f"{scratch}/manifest", f"{scratch}/silver"), dt.date(2026, 4, 2)
    first = silver_incremental(spark, objects(spark, 0, 3), *paths, day)
    assert {r.event_id for r in first.collect()} == {"e0", "e1", "e2"}
    second = silver_incremental(spark, objects(spark, 0, 5), *paths, day)
    assert {r.event_id for r in second.collect()} == {"e3", "e4"}
    assert silver_incremental(spark, objects(spark, 0, 5), *paths, day).count() == 0


def damage(spark, folder):
    spark.createDataFrame([("not parquet",)], "t string").coalesce(1).write.mode("append").text(folder)


def test_damaged_checkpoint_counts_as_empty_for_good(spark, scratch):
    paths, day = (f"{scratch}/manifest", f"{scratch}/silver"), dt.date(2026, 4, 2)
    damage(spark, paths[0])
    landed = [silver_incremental(spark, objects(spark, 0, n), *paths, day).count() for n in (2, 3, 3)]
    assert landed == [2, 1, 0]


def test_damaged_silver_stops_the_run(spark, scratch):
    damage(spark, f"{scratch}/silver/run_date=2026-04-01")
    with pytest.raises(Exception, match="(?i)parquet"):
        silver_incremental(spark, objects(spark, 0, 2), f"{scratch}/manifest", f"{scratch}/silver", dt.date(2026, 4, 2)).collect()


def test_a_body_is_one_object_and_nothing_more(spark):
    bodies = {'{"event_id":"a"}': True, ' {"event_id":NaN} ': True, '{"event_id":"a"}}': False, '{"event_id":"a"},"x":1': False,
              '{"event_id":"a"}} junk': False, '{"event_id":"a"},{}': False, "5": False, "": False, "[{}]": False, "{}": True}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", J.parse_object_fields(F.col("body"), ("event_id",))["ok"].alias("ok"))
    assert {r.body: r.ok for r in df.collect()} == bodies


def test_amount_texts(spark):
    amounts = {"12": True, "1.5e2": True, "-.5": True, "12d": False, "12f": False, "0x1p3": False, "NaN": False, "": False}
    body = '{"user_id":"u","device_type":"web","country":"US","amount":"%s"}'
    df = spark.createDataFrame([(a, body % a) for a in amounts], "request_id string, body string")
    assert {r.request_id: r.accepted for r in normalize_score_requests(df).collect()} == amounts


def test_replay_on_another_day_repeats_nothing(spark, scratch):
    day = dt.datetime(2026, 4, 1, 23, 59, tzinfo=dt.timezone.utc)
    row = (1, "valid", [], None, day, "e", "u", 900.0, "web", "US", "t", day, 3, day)
    batch = spark.createDataFrame([row], SI.STREAM_SCHEMA + ", processed_at timestamp")
    for _ in range(2):
        SI.write_ingest_batch(batch, 7, scratch, alert_threshold=0.4, velocity_threshold=2)
    assert spark.read.json(f"{scratch}/enriched").select("event_id", "fraud_score").collect() == [("e", 0.9)]
    health = {(r.metric, r.label): r.events for r in SI.read_ingest_health(spark, scratch).collect()}
    assert health["records", "all"] == health["processed", "success"] == health["fraud_alert", "all"] == health["velocity", "3"] == 1
    assert ("velocity", "2") not in health and ("fraud_score", "0.8") not in health


def test_object_names_arrive_unchanged(spark, scratch):
    names = [f"bronze/enriched/{n}.json" for n in ("_d", ".e", "a b", "a%20b", "é")]
    rows = [(n, '{"event_id":"x"}') for n in names] + [("bronze/enriched/bad.json", "{")]
    spark.createDataFrame(rows, "path string, body string").write.parquet(f"{scratch}/listing")
    for _ in range(2):
        stream = table_stream(spark, f"{scratch}/listing", "path string, body string")
        SB.start_bronze_incremental(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    good, bad = SB.read_outputs(spark, f"{scratch}/out")
    assert sorted(r.path for r in good.collect()) == sorted(names) and bad.count() == 1


def test_arrival_numbers_follow_time_across_partitions(spark):
    rows = [(p, offset, dt.datetime(2026, 4, 1, 12, 0, 0, 1_000 * ms)) for ms, p, offset in ((0, 1_000, 9), (0, 3, 2**40), (0, 3, 2**40 + 1), (1, 0, 0), (2, 7, 5))]
    df = spark.createDataFrame(rows, "p int, o long, t timestamp").select("t", kafka_seq(F.col("p"), F.col("o"), F.col("t")).alias("s"))
    got = [(r.s, r.t) for r in df.collect()]
    assert len({s for s, _ in got}) == 5 and [t for _, t in sorted(got)] == sorted(t for _, t in got) and min(got)[0] > 0


def test_gold_counts_the_first_of_copies_in_one_batch(spark, scratch):
    from txnlake.streaming import gold as SG
    from txnlake.streaming.sources import raw_file_stream

    day = dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc)

    def payload(i, user, country):
        event = {"event_id": f"e{i}", "user_id": user, "amount": 10.0, "device_type": "web", "country": country, "timestamp": "2026-04-01T12:00:00"}
        return bytearray(json.dumps(event).encode())

    def deliver(first_seq, country, part):
        rows = [(first_seq + i, None, payload(i, f"{country}{i}", country), day) for i in range(150)]
        spark.createDataFrame(rows, "seq long, msg_key string, value binary, broker_ts timestamp").write.parquet(f"{scratch}/src/part={part}")

    def run():
        SG.start_country_metrics_stream(raw_file_stream(spark, f"{scratch}/src/*"), f"{scratch}/gold", f"{scratch}/ck").awaitTermination()
        return {r.country: (r.transaction_count, r.total_amount) for r in SG.read_country_metrics(spark, f"{scratch}/gold").collect()}

    deliver(1000, "BBB", 0)
    deliver(0, "AAA", 1)
    assert run() == {"AAA": (150, 1500.0)}
    deliver(2000, "CCC", 2)
    assert run() == {"AAA": (150, 1500.0)}
