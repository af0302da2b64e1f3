"""File-writing jobs and file formats: SQL checks, round trips and the
stages each job promises to write."""

import os

import pytest
from pyspark.sql import types as T

from cohortlab.plans import jobs, learning, mortality
from cohortlab.plans import mortality_sql as s
from cohortlab.sources import io
from oracle_util import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cohort_statistics_report_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_matches(jobs.cohort_statistics_report(spark, d), d, s.COHORT_STATISTICS_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_events_ingest_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_matches(jobs.patient_events_ingest(spark, d), d, s.PATIENT_EVENTS_INGEST_SQL)


def test_ingest_job_counts_and_rerun(spark, odd_dir, tmp_out):
    raw = spark.read.parquet(os.path.join(odd_dir, "patient_events.parquet"))
    for _ in range(2):
        cur = jobs.run_patient_events_ingest(spark, odd_dir, tmp_out)
        quarantine = spark.read.parquet(os.path.join(tmp_out, "quarantine"))
        assert cur.count() + quarantine.count() == raw.count()
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_code", "null_date", "bad_family"}


def test_svmlight_round_trip(spark, sf0001):
    samples = mortality.discharge_samples(spark, sf0001)
    back = jobs.svmlight_export_reload(spark, sf0001)
    want = {r["patient_id"]: r for r in samples.collect()}
    got = {r["patient_id"]: r for r in back.collect()}
    assert set(want) == set(got)
    for pid, r in got.items():
        assert r["label"] == want[pid]["label"]
        assert r["feature_ids"] == want[pid]["feature_ids"]
        assert r["feature_values"] == pytest.approx(want[pid]["feature_values"], abs=1.5e-6)


def test_svmlight_parsing_edge_cases(spark):
    lines = spark.createDataFrame([("1 0:1 3:0.5 ",), ("0",), ("1 2:0.25",)], "value string")
    got = [tuple(r) for r in io.parse_svmlight(lines, "label").collect()]
    assert got == [(1, [0, 3], [1.0, 0.5]), (0, [], []), (1, [2], [0.25])]
    lines = spark.createDataFrame([("7 1 0:1.000000",), ("8 0",)], "value string")
    got = [tuple(r) for r in io.parse_svmlight(lines, "id label").collect()]
    assert got == [(7, 1, [0], [1.0]), (8, 0, [], [])]


def test_svmlight_lines_format(spark):
    df = spark.createDataFrame([(3, 1, [2, 10], [1 / 3, 1.0]), (4, 0, [], [])],
                               "patient_id long, label int, feature_ids array<int>, feature_values array<double>")
    got = {r["patient_id"]: r["line"] for r in io.svmlight_lines(df, "id label").collect()}
    assert got == {3: "3 1 2:0.333333 10:1.000000", 4: "4 0"}
    got = {r["patient_id"]: r["line"] for r in io.svmlight_lines(df.drop("label"), "label").collect()}
    assert got[4] == "1"


def test_heart_and_discharge_jobs_write_stages(spark, sf0001, tmp_out):
    heart = jobs.run_heart_feature_etl(spark, sf0001, os.path.join(tmp_out, "heart"))
    for stage in ("index_dates", "windowed_events", "normalized_features", "features_svmlight",
                  "features_svmlight_with_ids"):
        assert os.path.isdir(os.path.join(tmp_out, "heart", stage))
    assert heart.count() == mortality.heart_feature_etl(spark, sf0001).count()
    dis = jobs.run_discharge_feature_etl(spark, sf0001, os.path.join(tmp_out, "dis"))
    train = io.read_svmlight(spark, os.path.join(tmp_out, "dis", "train_svmlight"))
    test = io.read_svmlight(spark, os.path.join(tmp_out, "dis", "test_svmlight"))
    assert train.count() + test.count() == dis.count()


def test_sgd_jobs_round_trip(spark, sf0001, tmp_out):
    w = jobs.run_sgd_model_train(spark, sf0001, tmp_out).orderBy("feature_id").toPandas()
    direct = learning.sgd_model_train(spark, sf0001).orderBy("feature_id").toPandas()
    # The training file holds six decimals, so weights agree to that precision.
    assert list(w["weight"]) == pytest.approx(list(direct["weight"]), abs=1e-6)
    scored = jobs.run_sgd_model_test(spark, sf0001, tmp_out)
    assert scored.count() == mortality.discharge_samples(spark, sf0001).count()
    assert os.path.isdir(os.path.join(tmp_out, "roc_auc"))


def test_bagged_jobs(spark, sf0001, tmp_out):
    models = jobs.run_bagged_sgd_train(spark, sf0001, tmp_out)
    n = learning.vocabulary_size(spark, sf0001)
    assert models.count() == learning.N_MODELS * n
    assert len([p for p in os.listdir(os.path.join(tmp_out, "ensemble")) if p.startswith("model_id=")]) == 5
    scored = jobs.run_bagged_ensemble_test(spark, sf0001, tmp_out)
    direct = learning.bagged_ensemble_test(spark, sf0001)
    a = {r["patient_id"]: r["score"] for r in scored.collect()}
    b = {r["patient_id"]: r["score"] for r in direct.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_csv_sources(spark, tmp_out):
    path = os.path.join(tmp_out, "events.csv")
    with open(path, "w") as f:
        f.write("19,DIAG1,Diagnosis one,2005-01-02,1.0\n19,LAB2,Lab two,2005-01-03,\n")
    ev = io.read_events(spark, path).collect()
    assert ev[1]["value"] is None and str(ev[0]["event_date"]) == "2005-01-02"
    codes = os.path.join(tmp_out, "codes.txt")
    with open(codes, "w") as f:
        f.write("Lantus\nlantus\nMetformin\n")
    assert sorted(r["code"] for r in io.read_code_list(spark, codes).collect()) == ["lantus", "metformin"]


def test_quarantine_matches_sql(spark, odd_dir):
    from cohortlab.plans import mortality_sql
    assert_matches(jobs.patient_events_quarantine(spark, odd_dir), odd_dir,
                   mortality_sql.PATIENT_EVENTS_QUARANTINE_SQL)


def test_pca_job_keeps_model_for_new_vectors(spark, sf0001, tmp_out):
    from cohortlab.plans import clustering
    proj = jobs.run_pca_projection(spark, sf0001, tmp_out)
    vecs, _ = clustering.patient_vectors(spark, sf0001)
    again = clustering.project_new_vectors(os.path.join(tmp_out, "projection_model"), vecs)
    from cohortlab.operators.clustering import long_form
    a = {(r["patient_id"], r["component"]): r["value"] for r in proj.collect()}
    b = {(r["patient_id"], r["component"]): r["value"]
         for r in long_form(again, "projected", "component").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_command_line_runs_a_job(spark, sf0001, tmp_out):
    from cohortlab.__main__ import main
    main(["death_records_ingest", "--input", sf0001, "--output", tmp_out])
    assert spark.read.parquet(os.path.join(tmp_out, "outcomes")).count() > 0


def test_csv_view_external_table_and_delimited_round_trip(spark, tmp_out):
    # Made-up rows, with one malformed line in the CSV.
    path = os.path.join(tmp_out, "Med.csv")
    with open(path, "w") as f:
        f.write("Member_ID,Order_Date,Drug_Name\n1,2005-01-01T00:00:00Z,Lantus\n2,\"broken\n3,2005-02-01T00:00:00Z,Metformin\n")
    df = io.load_csv_view(spark, path)
    assert df.columns == ["Member_ID", "Order_Date", "Drug_Name"]
    assert spark.sql("SELECT count(*) FROM Med").first()[0] == df.count()
    out = os.path.join(tmp_out, "written")
    io.write_delimited(spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string"), out, sep="\t",
                       order_by=["k"])
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    io.register_table(spark, "written_back", out, schema, fmt="csv", options={"sep": "\t"})
    assert [tuple(r) for r in spark.sql("SELECT * FROM written_back ORDER BY k").collect()] == [(1, "a"), (2, "b")]
    # Replacing the table keeps its data folder.
    io.register_table(spark, "written_back", out, fmt="csv", options={"sep": "\t"})
    assert os.path.isdir(out)


def test_predictions_file_has_header_and_order(spark, tmp_out):
    pred = spark.createDataFrame([(5, 1), (2, 0), (9, 1)], "patient_id long, label int")
    out = os.path.join(tmp_out, "pred")
    io.write_predictions(pred, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["patient_id", "label"]
    assert sorted(int(r["patient_id"]) for r in back.collect()) == [2, 5, 9]


def test_report_job_returns_what_it_writes(spark, sf0001, tmp_out):
    report = jobs.run_cohort_statistics_report(spark, sf0001, tmp_out).collect()
    known = {t.name for t in spark.catalog.listTables()}
    assert sorted(map(str, report)) == sorted(map(str, jobs.cohort_statistics_report(spark, sf0001).collect()))
    assert {t.name for t in spark.catalog.listTables()} == known
    assert len(os.listdir(tmp_out)) == 12
    written = sum(spark.read.text(os.path.join(tmp_out, name)).count() for name in os.listdir(tmp_out))
    assert written == len(report)
