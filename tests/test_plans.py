"""Physical plan checks: shuffles, scans and where Python runs."""

import pytest
from txnlake.plans import ingest, monitoring
PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_velocity_is_one_hash_exchange(spark, sf0001):
    plan = _plan(ingest.velocity_10min_job(spark, sf0001))
    assert plan.count("hashpartitioning") == 1, plan


def test_raw_to_gold_shuffles_on_user_bucket_event_and_country(spark, sf0001):
    plan = _plan(ingest.raw_to_gold_job(spark, sf0001))
    assert plan.count("hashpartitioning") == 3, plan


def test_histograms_aggregate_without_a_keyed_shuffle(spark, sf0001):
    plan = _plan(monitoring.fraud_score_histogram_job(spark, sf0001))
    assert "hashpartitioning" not in plan, plan
