"""New patients: projecting their raw records and writing their feature files."""

import glob
import os

import numpy as np
import pytest

from cohortlab.operators import clustering as ops
from cohortlab.plans import clustering, jobs, mortality, phenotyping
from cohortlab.sources import tables


def values(df):
    return {(r["patient_id"], r["component"]): r["value"] for r in df.collect()}


@pytest.fixture(scope="module")
def bundle_dir(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("projection"))
    jobs.run_new_patient_pca_projection(spark, sf0001, out)
    return out


def test_saved_bundle_repeats_the_projection_of_known_patients(spark, sf0001, bundle_dir):
    """Signs included: the raw features of the patients behind the fit give what the fit gave them."""
    bundle = spark.read.parquet(os.path.join(bundle_dir, "projection_bundle"))
    again = values(ops.project_features(phenotyping.feature_tuples(spark, sf0001, filtered=False), bundle))
    want = values(clustering.pca_projection(spark, sf0001))
    assert again.keys() == want.keys()
    assert all(again[k] == pytest.approx(v, abs=1e-8) for k, v in want.items())


def test_new_members_match_dense_algebra(spark, sf0001, bundle_dir, tmp_path):
    saved = os.path.join(bundle_dir, "projection_bundle")
    got = values(jobs.run_new_patient_pca_projection(spark, sf0001, str(tmp_path), bundle_dir=saved))
    bundle = spark.read.parquet(saved).toPandas()
    places = {(r.family, r.feature): i for i, r in enumerate(bundle.itertuples())}
    rows = tables.read_table(spark, sf0001, "new_member_records").toPandas()
    rows = rows[rows["name"].notna() & (rows["name"].str.strip(" ") != "") & ((rows["source"] != "lab") | np.isfinite(rows["value"]))]
    w, sd = np.vstack(bundle["loadings"]), bundle["deviation"].to_numpy()
    want = {}
    for member, own in rows.groupby("member_id"):
        x = np.zeros(len(bundle))
        for (source, name), group in own.groupby(["source", "name"]):
            if (source, name) in places:
                x[places[source, name]] = group["value"].mean() if source == "lab" else len(group)
        z = np.where(sd > 0, (x - bundle["mean"]) / np.where(sd > 0, sd, 1), 0)
        want |= {(member, j): v for j, v in enumerate(z @ w)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-7) for k, v in want.items())


def test_members_with_unknown_or_unusable_records(spark, bundle_dir):
    """Made-up records: an unknown name still gives a row, a record without a name or value doesn't."""
    rows = [(1, "a", "diagnostic", None, "no such code", None), (2, "b", "lab", None, "Glucose", None), (3, "c", "medication", None, " ", None),
            (4, "d", "lab", None, "x", float("inf")), (5, "e", "other", None, "x", 1.0), (6, "f", "diagnostic", None, None, None)]
    records = spark.createDataFrame(rows, tables.schemas.NEW_MEMBER_RECORDS)
    bundle = spark.read.parquet(os.path.join(bundle_dir, "projection_bundle"))
    found = values(clustering.project_new_members(records, bundle))
    assert {k for k, _ in found} == {"a"} and len(found) == len(bundle.first()["loadings"])


def test_feature_files_hold_the_same_patients_line_by_line(spark, sf0001, tmp_path):
    for _ in range(2):  # a rerun replaces the files
        back = jobs.run_new_patient_feature_files(spark, sf0001, str(tmp_path)).collect()
    lines = {}
    for name in ("features_with_ids", "features_svmlight"):
        parts = sorted(glob.glob(f"{tmp_path}/{name}/part-*"))
        lines[name] = "".join(open(p).read() for p in parts).splitlines()
    want = {r["patient_id"]: r for r in mortality.unlabeled_patient_features(spark, sf0001).collect()}
    ids = [int(line.split(" ")[0]) for line in lines["features_with_ids"]]
    assert ids == sorted(want)
    for pid, line, other in zip(ids, lines["features_with_ids"], lines["features_svmlight"]):
        pairs = " ".join(f"{i}:{v:.6f}" for i, v in zip(want[pid]["feature_ids"], want[pid]["feature_values"]))
        assert line == f"{pid} {pairs}" and other == f"1 {pairs}"
    assert {r["patient_id"]: len(r["feature_ids"]) for r in back} == {k: len(r["feature_ids"]) for k, r in want.items()}
    assert dict(jobs.new_patient_feature_files(spark, sf0001).dtypes)["feature_ids"] == "array<bigint>"
