import pytest
from pyspark.sql import functions as F

from txnlake.functions import scoring as S
from txnlake.operators.histograms import cumulative_histogram


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_rule_score_thresholds(spark):
    df = spark.createDataFrame([(100.0, 5), (100.0, 6), (5000.0, 1)], "amount double, velocity long")
    score, reason = S.rule_fraud_score(F.col("amount"), F.col("velocity"))
    got = df.select(score.alias("s"), reason.alias("r")).collect()
    assert [r.s for r in got] == [pytest.approx(0.1), 0.9, 0.5]
    assert got[1].r == "High velocity: 6 transactions in 10m" and got[0].r == "Amount-based scoring"


def test_blended_score(spark):
    assert _one(spark, S.blended_fraud_score(F.col("a"), F.col("v")), [(5000.0, 10)], "a double, v long") == [3.5]


def test_feature_lookups(spark):
    devices = [("web",), ("desktop",), (None,)]
    assert _one(spark, S.training_device_risk(F.col("d")), devices, "d string") == [0.2, 0.1, 0.2]
    assert _one(spark, S.serving_device_risk(F.col("d")), devices, "d string") == [0.3, 0.5, 0.5]
    countries = [("Russia",), ("France",), ("India",), (None,)]
    assert _one(spark, S.training_country_flag(F.col("c")), countries, "c string") == [1, 0, 0, 0]
    assert _one(spark, S.serving_country_flag(F.col("c")), countries, "c string") == [1, 1, 0, 1]


def test_high_value_and_decision(spark):
    assert _one(spark, S.high_value(F.col("a")), [(299.99,), (300.0,)], "a double") == [False, True]
    p = [(0.79996,), (0.8,)]
    assert _one(spark, S.round_half_up(F.col("p")), p, "p double") == [0.8, 0.8]
    assert _one(spark, S.risk_label(F.col("p")), p, "p double") == ["LOW", "HIGH"]
    assert _one(spark, S.risk_decision(F.col("p")), p, "p double") == ["ALLOW", "BLOCK"]


def test_histogram_is_cumulative_with_empty_buckets(spark):
    df = spark.createDataFrame([(0.5,), (0.05,), (0.95,)], "x double")
    got = {r.bound: (r.events, r.value_sum) for r in cumulative_histogram(df, "x", (0.1, 0.5, 0.7, 1.0)).collect()}
    assert {b: e for b, (e, _) in got.items()} == {"0.1": 1, "0.5": 2, "0.7": 2, "1.0": 3, "+Inf": 3}
    assert all(s == pytest.approx(1.5) for _, s in got.values())
    empty = {r.bound: r.events for r in cumulative_histogram(df.limit(0), "x", (0.1,)).collect()}
    assert empty == {"0.1": 0, "+Inf": 0}
