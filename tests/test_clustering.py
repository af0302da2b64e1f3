"""Scaling, PCA and clustering checked against NumPy and known answers."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from cohortlab.operators import clustering
from cohortlab.plans import clustering as plans


def _dense(pdf, key):
    return pdf.pivot(index="patient_id", columns=key, values="value").sort_index()


def test_standardize_and_pca_match_numpy(spark, sf001):
    vecs, n = plans.patient_vectors(spark, sf001)
    raw = vecs.select("patient_id", vector_to_array("features").alias("x")).toPandas().sort_values("patient_id")
    x = np.vstack(raw["x"].to_numpy())
    mean, std = x.mean(0), x.std(0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    got = _dense(plans.standardized_vectors(spark, sf001).toPandas(), "feature_id").to_numpy()
    assert got == pytest.approx(z, abs=1e-9)

    proj = _dense(plans.pca_projection(spark, sf001).toPandas(), "component").to_numpy()
    cov = np.cov(z, rowvar=False)
    vals, vecs_np = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:proj.shape[1]]
    want = z @ vecs_np[:, order]
    for j in range(proj.shape[1]):
        sign = np.sign(np.dot(proj[:, j], want[:, j])) or 1.0
        assert proj[:, j] == pytest.approx(sign * want[:, j], abs=1e-6)
    variances = proj.var(0, ddof=1)
    assert all(variances[i] >= variances[i + 1] - 1e-9 for i in range(len(variances) - 1))


def test_kmeans_nearest_centre_and_repeatable(spark, sf001):
    a = plans.kmeans_clusters(spark, sf001).toPandas().sort_values("patient_id").reset_index(drop=True)
    b = plans.kmeans_clusters(spark, sf001).toPandas().sort_values("patient_id").reset_index(drop=True)
    assert a.equals(b)
    _, projected = plans.projection(spark, sf001)
    pts = projected.select("patient_id", vector_to_array("projected").alias("p")).toPandas()
    merged = pts.merge(a, on="patient_id")
    P = np.vstack(merged["p"].to_numpy())
    centres = {c: P[merged["cluster"] == c].mean(0) for c in merged["cluster"].unique()}
    for p, c in zip(P, merged["cluster"]):
        d = {k: np.sum((p - v) ** 2) for k, v in centres.items()}
        assert d[c] <= min(d.values()) + 1e-6


def test_gmm_probabilities(spark, sf001):
    out = plans.gaussian_mixture_clusters(spark, sf001).toPandas()
    assert out["probability"].between(1 / 3 - 1e-9, 1 + 1e-9).all()
    assert set(out["cluster"]).issubset({0, 1, 2})


def test_streaming_update_known_answer(spark):
    pts = spark.createDataFrame([([1.0],), ([2.0],), ([9.0],)], "point array<double>")
    centres = [(0, [0.0], 0.5), (1, [10.0], 0.5)]
    new = clustering.update_centres(pts, centres, decay=1.0)
    assert new[0][1][0] == pytest.approx(1.2) and new[0][2] == pytest.approx(2.5)
    assert new[1][1][0] == pytest.approx((10 * 0.5 + 9) / 1.5)
    new = clustering.update_centres(pts, centres, decay=0.5)
    assert new[0][1][0] == pytest.approx(1.454545, abs=1e-6)
    new = clustering.update_centres(pts, centres, decay=0.5, unit="batches")
    assert new[0][1][0] == pytest.approx(3 / 2.25)


def test_clustering_purity_bounds(spark, sf001):
    from cohortlab.plans import phenotyping
    labels = phenotyping.t2dm_phenotype_labels(spark, sf001).toPandas()
    share = labels["phenotype"].value_counts(normalize=True).max()
    rows = plans.phenotype_clustering_purity(spark, sf001).collect()
    assert len(rows) == 6
    for r in rows:
        assert share - 1e-9 <= r["purity"] <= 1.0
