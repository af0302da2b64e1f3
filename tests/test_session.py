"""Session helpers: the scratch folder comes from the session, stage tables
live under it, and the package can be shipped to Python workers."""

import os

from pyspark.sql import functions as F

from cohortlab import session


def test_stage_tables_live_under_the_checkpoint_folder(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert session.scratch_dir(spark) == base
    path = session.scratch_path(spark, "probe")
    assert path.startswith(base.rstrip("/") + "/probe-")
    assert path != session.scratch_path(spark, "probe")


def test_checkpointed_frame_is_read_back_from_parquet(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    staged = session.checkpointed(df, "squares")
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    assert sorted(r["sq"] for r in staged.collect()) == [i * i for i in range(10)]


def test_ship_package_is_idempotent(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED


def test_release_scratch_removes_only_this_runs_stage_tables(spark, tmp_path):
    app = spark.sparkContext.applicationId
    earlier = session._MADE.pop(app, [])
    try:
        staged = session.checkpointed(spark.range(5), "released")
        assert staged.count() == 5
        path = session._MADE[app][0]
        local = path.split("file:", 1)[-1]
        neighbour = tmp_path / "not-made-here"
        neighbour.mkdir()
        assert session.release_scratch(spark) == 1
        assert not os.path.exists(local)
        assert neighbour.exists()
        assert session.release_scratch(spark) == 0
    finally:
        session._MADE.setdefault(app, []).extend(earlier)
