"""A hot patient holding a third of all rows and a hot code: results still
match the plain-SQL statements, with skew-join splitting forced on."""

import datetime as dt
import os

import numpy as np
import pytest

from cohortlab.plans import mortality as q
from cohortlab.plans import mortality_sql as s
from oracle_util import assert_matches


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    d = str(tmp_path_factory.mktemp("skewed"))
    n = 30000
    hot = n // 3
    patients = np.concatenate([np.full(hot, 1), rng.integers(2, 400, n - hot)])
    codes = np.where(rng.random(n) < 0.3, "LAB1", [f"DIAG{k}" for k in rng.integers(0, 50, n)])
    base = dt.date(2005, 1, 1)
    rows = []
    for i, (p, c) in enumerate(zip(patients, codes)):
        value = None if (c == "LAB1" and i % 7 == 0) else float(i % 5)
        rows.append((int(p), str(c), "made-up description", base + dt.timedelta(days=int(rng.integers(0, 3000))),
                     value, dt.datetime(2015, 1, 1)))
    spark.createDataFrame(rows, "patient_id long, event_id string, event_description string, "
                                "event_date date, value double, loaded_at timestamp") \
        .write.parquet(os.path.join(d, "patient_events.parquet"))
    deaths = [(int(p), base + dt.timedelta(days=2500), 1, dt.datetime(2015, 1, 1)) for p in (1, 5, 6, 7)]
    spark.createDataFrame(deaths, "patient_id long, death_date date, label int, recorded_at timestamp") \
        .write.parquet(os.path.join(d, "mortality.parquet"))
    return d


@pytest.mark.parametrize("fn,sql", [
    (q.patient_event_profile, s.PATIENT_EVENT_PROFILE_SQL),
    (q.labelled_events, s.LABELLED_EVENTS_SQL),
    (q.observation_window_events, s.OBSERVATION_WINDOW_EVENTS_SQL),
    (q.max_normalized_features, s.MAX_NORMALIZED_FEATURES_SQL),
    (q.top_codes_by_cohort, s.TOP_CODES_BY_COHORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_skewed_matches_sql(spark, skewed_dir, fn, sql):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert_matches(fn(spark, skewed_dir), skewed_dir, sql)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_patient_partition_is_split(spark, skewed_dir):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = q.aligned_events(spark, skewed_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
