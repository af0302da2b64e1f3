"""Edge-case fixtures for cohorts, windows, labels, ordering and top codes,
and properties that must hold on the real tables."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlab.operators import cohorts, features
from cohortlab.plans import mortality

D0 = dt.date(2010, 1, 1)


def day(offset):
    return D0 + dt.timedelta(days=offset)


def frames(spark, events, deaths):
    ev = spark.createDataFrame(events, "patient_id long, event_id string, event_description string, "
                                       "event_date date, value double, loaded_at timestamp")
    mo = spark.createDataFrame(deaths, "patient_id long, death_date date, label int, recorded_at timestamp")
    return ev, mo


T = dt.datetime(2015, 1, 1)


def test_window_boundaries_exact(spark):
    events = [(2, f"LAB{k}", None, day(-k), 1.0, T) for k in (-1, 0, 2000, 2001)]
    deaths = [(2, day(30), 1, T)]   # index date = day(0)
    ev, mo = frames(spark, events, deaths)
    got = sorted(r["days_before_index"] for r in cohorts.windowed_events(ev, mo).collect())
    assert got == [0, 2000]


def test_byte_order_vocabulary_and_bucketed_index(spark):
    df = spark.createDataFrame([("LAB9",), ("LAB10",), ("DIAG1",), ("LAB10",), ("DRUG2",)], "event_id string")
    voc = {r["feature"]: r["feature_id"] for r in features.build_vocabulary(df).collect()}
    assert voc == {"DIAG1": 0, "DRUG2": 1, "LAB10": 2, "LAB9": 3}
    many = spark.createDataFrame([(f"C{i:03d}",) for i in range(57)], "event_id string")
    a = {r["feature"]: r["feature_id"] for r in features.build_vocabulary(many).collect()}
    b = {r["feature"]: r["feature_id"] for r in features.build_vocabulary(many, rows_per_bucket=5).collect()}
    assert a == b and sorted(a.values()) == list(range(57))


def test_normalize_events_parses_and_renames(spark):
    raw = spark.createDataFrame([("9", "DIAG1", "d", "2005-01-02", "1.5"), ("9", "LAB1", None, "bad", "x")],
                                "pid string, code string, descr string, ts string, v string")
    out = cohorts.normalize_events(raw, {"patient_id": "pid", "event_id": "code",
                                         "event_description": "descr", "event_date": "ts", "value": "v"}).collect()
    assert out[0]["event_date"] == dt.date(2005, 1, 2) and out[0]["value"] == 1.5
    assert out[1]["event_date"] is None and out[1]["value"] is None


def test_properties_on_tables(spark, sf001):
    valid, dead = mortality._base(spark, sf001)
    assert (cohorts.alive_events(valid, dead).count() + cohorts.dead_events(valid, dead).count()
            == valid.count())
    norm = mortality.max_normalized_features(spark, sf001)
    bounds = norm.agg(F.min("value"), F.max("value")).first()
    assert bounds[0] > 0 and bounds[1] == 1.0
    per_feature = norm.groupBy("feature_id").agg(F.max("value").alias("m"))
    assert per_feature.filter("m != 1.0").count() == 0
    voc = mortality.code_vocabulary(spark, sf001)
    ids = sorted(r["feature_id"] for r in voc.collect())
    assert ids == list(range(len(ids)))


def test_approx_quartiles_within_rank_tolerance(spark, sf001):
    prof = mortality.patient_event_profile(spark, sf001).toPandas()
    prof["cohort"] = prof["label"].map({1: "dead", 0: "alive"})
    got = mortality.approx_cohort_quantiles(spark, sf001).toPandas()
    cols = {"event_count": "n_events", "encounter_count": "n_encounters", "record_length": "record_length"}
    assert len(got) == 2 * 3 * 3
    for _, r in got.iterrows():
        vals = prof.loc[prof["cohort"] == r["cohort"], cols[r["metric"]]].sort_values().to_numpy()
        n = len(vals)
        assert r["n_patients"] == n
        # Some rank of the reported value lies within 0.01 n of q n.
        lo = (vals < r["value"]).sum()
        hi = (vals <= r["value"]).sum()
        assert hi > 0 and lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n
