import contextlib
import io

from pyspark.sql import functions as F

from txnlake.operators.id_store import stored_ids, without_stored


def _silver(spark, rows):
    return spark.createDataFrame(rows, "event_id string, run_id string")


def _ids(df):
    return sorted(r.event_id for r in df.collect())


def test_store_follows_the_table(spark, scratch):
    # Made-up runs; one row has no id and one no run.
    first = _silver(spark, [("a", "r1"), ("b", "r1"), (None, "r1"), ("old", None)])
    assert _ids(stored_ids(first, f"{scratch}/ids", buckets=4)) == ["a", "b", "old"]
    both = first.union(_silver(spark, [("c", "r2"), ("a", "r2")]))
    assert sorted(set(_ids(stored_ids(both, f"{scratch}/ids", buckets=4)))) == ["a", "b", "c", "old"]
    assert stored_ids(both, f"{scratch}/ids", buckets=4).count() == 5
    # Another number of buckets is a store of its own, filled from the table.
    assert sorted(set(_ids(stored_ids(both, f"{scratch}/ids", buckets=3)))) == ["a", "b", "c", "old"]


def test_stored_ids_are_not_moved(spark, scratch):
    stored = stored_ids(_silver(spark, [(f"e{i}", "r") for i in range(1000)]), f"{scratch}/ids", buckets=8)
    batch = spark.range(500, 1500).select(F.format_string("e%d", "id").alias("event_id"), F.lit(1).alias("event"))
    fresh = without_stored(batch, stored)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        fresh.explain("formatted")
    assert "Bucketed: true" in plan.getvalue()
    assert _ids(fresh) == sorted(f"e{i}" for i in range(1000, 1500))
    assert without_stored(batch, stored.limit(0)).count() == 1000


def test_ids_missing_after_a_stopped_run_are_added(spark, scratch):
    # Silver holds a run that stopped before its ids were stored.
    store = f"{scratch}/ids"
    stored_ids(_silver(spark, [("a", "r1")]), store)
    silver = _silver(spark, [("a", "r1"), ("b", "stopped")])
    batch = _silver(spark, [("a", "r3"), ("b", "r3"), ("c", "r3")])
    assert _ids(without_stored(batch, stored_ids(silver, store))) == ["c"]
