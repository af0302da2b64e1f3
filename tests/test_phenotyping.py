"""Clinical-extract queries against their plain-SQL statements, plus rule
fixtures written for each case path and control condition."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import clinical, phenotype
from cohortlab.plans import phenotyping as q
from cohortlab.plans import phenotyping_sql as s
from oracle_util import assert_matches

CASES = [
    (q.clinical_records_load, s.CLINICAL_RECORDS_LOAD_SQL),
    (q.t2dm_phenotype_labels, s.T2DM_PHENOTYPE_LABELS_SQL),
    (q.t2dm_case_paths, s.T2DM_CASE_PATHS_SQL),
    (q.diabetes_treatment_pathways, s.DIABETES_TREATMENT_PATHWAYS_SQL),
    (q.t2dm_controls, s.T2DM_CONTROLS_SQL),
    (q.phenotype_counts, s.PHENOTYPE_COUNTS_SQL),
    (q.candidate_code_lists, s.CANDIDATE_CODE_LISTS_SQL),
    (q.diagnosis_count_features, s.DIAGNOSIS_COUNT_FEATURES_SQL),
    (q.medication_count_features, s.MEDICATION_COUNT_FEATURES_SQL),
    (q.lab_mean_features, s.LAB_MEAN_FEATURES_SQL),
    (q.phenotype_feature_vectors, s.PHENOTYPE_FEATURE_VECTORS_SQL),
    (q.phenotype_filtered_feature_vectors, s.PHENOTYPE_FILTERED_FEATURE_VECTORS_SQL),
    (q.cluster_purity, s.CLUSTER_PURITY_SQL),
    (q.phenotype_feature_profile, s.PHENOTYPE_FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_matches(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_matches(fn(spark, odd_dir), odd_dir, sql)


CRITERIA = [
    {"list_name": "t1dm_dx", "code": "250.01", "match": "exact", "limit_value": None},
    {"list_name": "t2dm_dx", "code": "250.00", "match": "exact", "limit_value": None},
    {"list_name": "t1dm_med", "code": "lantus", "match": "exact", "limit_value": None},
    {"list_name": "t2dm_med", "code": "metformin ", "match": "exact", "limit_value": None},
    {"list_name": "dm_related_dx", "code": "250.", "match": "prefix", "limit_value": None},
    {"list_name": "dm_related_dx", "code": "V77.1", "match": "exact", "limit_value": None},
    {"list_name": "glucose_test", "code": "glucose", "match": "contains", "limit_value": None},
    {"list_name": "abnormal_lab_ge", "code": "hba1c", "match": "exact", "limit_value": 6.0},
    {"list_name": "abnormal_lab_gt", "code": "glucose", "match": "exact", "limit_value": 110.0},
]


def rules(spark):
    return spark.createDataFrame([(r["list_name"], r["code"], r["match"], r["limit_value"]) for r in CRITERIA],
                                 "list_name string, code string, match string, limit_value double")


def test_any_number_of_criteria(spark):
    more = spark.range(120_000).selectExpr("'t2dm_dx' as list_name", "concat('X', id) as code", "'exact' as match",
                                           "cast(null as double) as limit_value")
    records = spark.createDataFrame([("diagnostic", "p1", dt.date(2005, 1, 1), "x119999", None),
                                     ("diagnostic", "p2", dt.date(2005, 1, 1), "x120000", None)],
                                    "source string, patient_id string, event_date date, name string, value double")
    found = phenotype.phenotype_table(records, rules(spark).unionByName(more)).collect()
    assert {r["patient_id"]: r["phenotype"] for r in found} == {"p1": 1, "p2": 3}


def test_only_decimal_text_is_a_lab_value(spark):
    texts = ["5f", "7d", "0x1p3", "inf", "NaN", " 6.5 ", "-.5", "1e2", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "numeric_result string")
    assert [r[0] for r in df.select(clinical._lab_number("numeric_result")).collect()] == [None] * 5 + [6.5, -0.5, 100.0, 3.0]


def test_rule_fixtures(spark):
    d = dt.date
    rows = [
        # path 1: type 2 diagnosis, no type 1 medicine
        ("diagnostic", "p1", d(2005, 1, 1), " 250.00", None),
        # path 2: type 1 medicine only (mixed case)
        ("diagnostic", "p2", d(2005, 1, 1), "250.00", None),
        ("medication", "p2", d(2005, 2, 1), "LANTUS", None),
        # path 3: type 2 medicine strictly first
        ("diagnostic", "p3", d(2005, 1, 1), "250.00", None),
        ("medication", "p3", d(2005, 2, 1), "Metformin", None),
        ("medication", "p3", d(2005, 3, 1), "lantus", None),
        # both medicines first ordered the same day: not a case
        ("diagnostic", "p4", d(2005, 1, 1), "250.00", None),
        ("medication", "p4", d(2005, 2, 1), "metformin", None),
        ("medication", "p4", d(2005, 2, 1), "Lantus", None),
        ("lab", "p4", d(2005, 2, 1), "Glucose", 90.0),
        # type 1 diagnosis excludes
        ("diagnostic", "p5", d(2005, 1, 1), "250.00", None),
        ("diagnostic", "p5", d(2005, 1, 1), "250.01", None),
        # control: glucose tests, normal values, unrelated diagnosis
        ("lab", "c1", d(2005, 1, 1), "Fasting GLUCOSE", 99.0),
        ("lab", "c1", d(2005, 1, 2), "glucose", 110.0),
        ("diagnostic", "c1", d(2005, 1, 1), "401.9", None),
        # abnormal glucose (> 110) and abnormal HbA1c (>= 6.0): not controls
        ("lab", "c2", d(2005, 1, 1), "Glucose", 110.5),
        ("lab", "c3", d(2005, 1, 1), "glucose", 80.0),
        ("lab", "c3", d(2005, 1, 1), "HbA1c", 6.0),
        # related diagnosis by lower-cased code: not a control
        ("lab", "c4", d(2005, 1, 1), "glucose", 80.0),
        ("diagnostic", "c4", d(2005, 1, 1), "v77.1", None),
    ]
    records = spark.createDataFrame(rows, "source string, patient_id string, event_date date, name string, value double")
    table = {r["patient_id"]: (r["phenotype"], r["path"], r["n_glucose_labs"])
             for r in phenotype.phenotype_table(records, rules(spark)).collect()}
    assert table["p1"][:2] == (1, 1)
    assert table["p2"][:2] == (1, 2)
    assert table["p3"][:2] == (1, 3)
    assert table["p4"][0] == 3
    assert table["p5"][0] == 3
    assert table["c1"] == (2, 0, 2)
    assert table["c2"][0] == 3 and table["c3"][0] == 3 and table["c4"][0] == 3


def test_time_parsing_and_quarantine(spark):
    # Made-up extracts: one bad time, one unmatched visit, odd lab results.
    enc = spark.createDataFrame([(1, "0001", "2008-04-16T23:37:53-05:00", "inpatient"),
                                 (2, "0001", "2008/04/16", "outpatient"),
                                 (3, "0002", "2008-04-16T01:00:00+02", None)],
                                "encounter_id long, member_id string, encounter_datetime string, encounter_type string")
    dx = spark.createDataFrame([(1, "250.00", 1), (2, "401.9", 1), (3, "  ", 1), (9, "250.00", 1)],
                               "encounter_id long, code string, dx_priority int")
    lab = spark.createDataFrame([("0001", "2008-04-16T10:00:00Z", "Glucose", "NaN", ""),
                                 ("0001", "2008-04-16T10:00:00Z", "Glucose", "<0.5", ""),
                                 ("0001", "2008-04-16T10:00:00Z", "Glucose", "", ""),
                                 ("0001", "2008-04-16T10:00:00Z", "Glucose", "7.5", "mg")],
                                "member_id string, date_resulted string, result_name string, numeric_result string, units string")
    med = spark.createDataFrame([(1, "0001", "", "Lantus", None), (2, "0002", "2008-01-01T00:00:00Z", None, None),
                                 (3, "0002", "2008-01-01T00:00:00Z", " Metformin", "5 mg")],
                                "order_id long, member_id string, order_date string, medication string, dose string")
    records, quarantine = clinical.type_records(enc, dx, lab, med)
    got = sorted(tuple(r) for r in records.collect())
    assert got == [("diagnostic", "0001", dt.date(2008, 4, 17), "250.00", None),
                   ("lab", "0001", dt.date(2008, 4, 16), "Glucose", 7.5),
                   ("medication", "0002", dt.date(2008, 1, 1), " Metformin", None)]
    reasons = sorted((r["source_table"], r["reason"]) for r in quarantine.collect())
    assert reasons == [("encounter_dx", "bad_time"), ("encounter_dx", "missing_name"),
                       ("encounter_dx", "unmatched_encounter"), ("lab_results", "bad_value"),
                       ("lab_results", "bad_value"), ("lab_results", "bad_value"),
                       ("medication_orders", "bad_time"), ("medication_orders", "missing_name")]


def test_pathways_name_each_medicine_once(spark):
    """Letter case, blanks and repeated orders change nothing; medicines of one day form a step."""
    records = spark.createDataFrame([
        ("a", "medication", "2010-01-05", " Metformin"), ("a", "medication", "2010-02-01", "METFORMIN"), ("a", "medication", "2010-01-05", "lantus "),
        ("a", "medication", "2010-03-01", "glipizide"), ("a", "medication", "2009-01-01", "aspirin"), ("a", "lab", "2009-01-01", "lantus"),
        ("b", "medication", "2010-01-01", "aspirin"), ("c", "medication", "2010-01-01", "lantus")], "patient_id string, source string, d string, name string")
    medicines = spark.createDataFrame([("metformin",), ("lantus",), ("glipizide",)], "name string")
    cases = spark.createDataFrame([("a",), ("b",)], "patient_id string")
    rows = phenotype.treatment_pathways(records.withColumn("event_date", F.to_date("d")), cases, medicines).collect()
    assert {tuple(r) for r in rows} == {("a", "lantus + metformin > glipizide", 55), ("b", "", None)}
