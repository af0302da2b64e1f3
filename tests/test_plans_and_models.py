"""Physical-plan checks and model-quality checks."""

import numpy as np
import pytest

from cohortlab.operators import clustering, evaluation
from cohortlab.plans import mortality, phenotyping

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [mortality.heart_feature_etl, mortality.discharge_feature_etl,
                                mortality.heart_cohort_statistics, mortality.top_codes_by_cohort,
                                phenotyping.t2dm_phenotype_labels, phenotyping.phenotype_feature_vectors])
def test_no_python_outside_sgd(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = mortality.observation_window_events(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(event_id)" in text and "IsNotNull(event_date)" in text
    assert "event_description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_clusterers_recover_separated_blobs(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0, 0], [20, 0, 0], [0, 20, 0]], dtype=float)
    rows = [(f"p{i}", int(i % 3), (centres[i % 3] + rng.normal(size=3)).tolist()) for i in range(300)]
    from pyspark.ml.functions import array_to_vector
    df = spark.createDataFrame(rows, "patient_id string, class int, x array<double>") \
        .withColumn("projected", array_to_vector("x"))
    _, km = clustering.kmeans(df)
    _, gm = clustering.gaussian_mixture(df)
    for out in (km, gm):
        assert evaluation.purity(out.select("cluster", "class")).first()["purity"] == pytest.approx(1.0)


def test_streaming_update_equals_mllib(spark):
    from pyspark.mllib.clustering import StreamingKMeansModel
    from pyspark.mllib.linalg import Vectors
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(60, 2)) * 3
    start = [(0, [0.0, 0.0], 0.5), (1, [3.0, 3.0], 0.5), (2, [-3.0, 1.0], 0.5)]
    for decay, unit in ((1.0, "points"), (0.7, "batches"), (0.99, "points")):
        model = StreamingKMeansModel([Vectors.dense(c) for _, c, _ in start], [w for _, _, w in start])
        model = model.update(spark.sparkContext.parallelize([Vectors.dense(p) for p in pts], 3), decay, unit)
        df = spark.createDataFrame([(p.tolist(),) for p in pts], "point array<double>")
        mine = clustering.update_centres(df, start, decay, unit)
        for (_, c, w), ref_c, ref_w in zip(mine, model.centers, model.clusterWeights):
            assert c == pytest.approx(list(ref_c), abs=1e-9)
            assert w == pytest.approx(ref_w, abs=1e-9)
