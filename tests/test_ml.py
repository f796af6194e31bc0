import numpy as np
import pyarrow.parquet as pq
import pytest
from txnlake.ml import registry as R
from txnlake.ml import requests as Q


def _newton_logistic(x, y, c=1.0, iters=100):
    """Minimise 0.5*|w|^2 + c*sum(logloss) with an unpenalised intercept."""
    xb = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ beta))
        grad = c * xb.T @ (p - y) + pen @ beta
        hess = c * (xb.T * (p * (1 - p))) @ xb + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_normalize_requests_rules(spark):
    # Made-up request bodies covering accepted and rejected forms.
    bodies = {
        "ok": '{"user_id": "u", "amount": 12.5, "device_type": "phone", "country": "X", "extra": 1}',
        "quoted": '{"user_id": "u", "amount": "7.25", "device_type": "web", "country": "USA", "velocity_10min": "3"}',
        "negative": '{"user_id": "u", "amount": -4, "device_type": "web", "country": "USA", "velocity_10min": 2}',
        "nan": '{"user_id": "u", "amount": NaN, "device_type": "web", "country": "USA"}',
        "bool": '{"user_id": "u", "amount": true, "device_type": "web", "country": "USA"}',
        "null_amount": '{"user_id": "u", "amount": null, "device_type": "web", "country": "USA"}',
        "text": '{"user_id": "u", "amount": "abc", "device_type": "web", "country": "USA"}',
        "null_velocity": '{"user_id": "u", "amount": 1, "device_type": "web", "country": "USA", "velocity_10min": null}',
        "missing": '{"user_id": "u", "amount": 1, "device_type": "web"}',
        "numeric_user": '{"user_id": 5, "amount": 1, "device_type": "web", "country": "USA"}',
        "broken": '{"user_id": "u", "amount": 1',
    }
    df = spark.createDataFrame(
        [(k, None, v) for k, v in bodies.items()] + [("ok", None, bodies["ok"])],
        "request_id string, received_at timestamp, body string",
    )
    got = {r.request_id: r for r in Q.normalize_score_requests(df).collect()}
    assert len(got) == len(bodies)
    accepted = {k for k, r in got.items() if r.accepted}
    assert accepted == {"ok", "quoted", "negative"}
    assert got["ok"].velocity_10min == 0 and got["ok"].amount == 12.5
    assert got["quoted"].amount == 7.25 and got["quoted"].velocity_10min == 3
    assert got["nan"].user_id is None and got["nan"].amount is None


def test_serving_profile_lookups(spark):
    # Made-up accepted requests exercising every lookup branch.
    rows = [
        ("a", None, '{"user_id": "u", "amount": 300, "device_type": "mobile", "country": "USA"}'),
        ("b", None, '{"user_id": "u", "amount": 299.99, "device_type": "web", "country": "France"}'),
        ("c", None, '{"user_id": "u", "amount": 1, "device_type": "Mobile", "country": "India"}'),
    ]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    got = {r.request_id: r for r in Q.serving_features(df).collect()}
    assert (got["a"].device_risk_score, got["a"].country_risk_flag, got["a"].is_high_value) == (0.8, 0, 1)
    assert (got["b"].device_risk_score, got["b"].country_risk_flag, got["b"].is_high_value) == (0.3, 1, 0)
    assert (got["c"].device_risk_score, got["c"].country_risk_flag) == (0.5, 0)


def test_latest_model_version_uses_training_time(spark, sf001):
    reg = spark.read.parquet(f"{sf001}/model_versions.parquet")
    got = {r.model_name: r.version for r in R.latest_model_version(reg).collect()}
    pdf = pq.read_table(f"{sf001}/model_versions.parquet").to_pandas()
    want = {name: g.sort_values("trained_at").iloc[-1]["version"] for name, g in pdf.groupby("model_name")}
    assert got == want


def test_model_roundtrip_scores_identically(spark, sf001, scratch):
    from txnlake.ml.serve import model_roundtrip

    silver = spark.read.parquet(f"{sf001}/silver_events.parquet")
    row = model_roundtrip(spark, silver, scratch).first()
    assert row.identical and row.rows_scored == silver.filter("amount IS NOT NULL").count()
    assert row.model_name == "fraud_model" and list(row.features) == ["amount", "device_risk_score", "country_risk_flag"]
