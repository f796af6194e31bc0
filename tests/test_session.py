from txnlake import session


def test_work_root_uses_the_configured_checkpoint_folder(spark):
    root = session.work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")


def test_run_folders_are_fresh_and_under_the_root(spark):
    a = session.new_run_dir(spark, "job")
    b = session.new_run_dir(spark, "job")
    root = session.work_root(spark)
    assert a != b and a.startswith(root) and b.startswith(root)


def test_table_path_joins_cleanly():
    assert session.table_path("/data/tables/", "raw_events") == "/data/tables/raw_events.parquet"
