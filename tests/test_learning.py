"""Sampling, SGD and evaluation: known answers, brute-force checks and
partition independence."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import evaluation, sampling, sgd
from cohortlab.plans import learning


def _samples(spark, rows):
    return spark.createDataFrame(
        rows, "patient_id long, label int, feature_ids array<int>, feature_values array<double>")


def brute_pass(rows, n_features, eta, mu):
    w = np.zeros(n_features)
    for _, y, ids, vals in sorted(rows, key=lambda r: r[0]):
        s = sum(w[i] * v for i, v in zip(ids, vals))
        p = 1 / (1 + math.exp(-s))
        for i, v in zip(ids, vals):
            w[i] += eta * (y - p) * v
        w *= (1 - 2 * eta * mu)
    return w


def test_sgd_known_answer(spark):
    w = sgd.sgd_pass([[0, 1]], [[1.0, 0.5]], [1], np.zeros(2), 0.1, 0.0)
    assert w == pytest.approx([0.05, 0.025])
    w = sgd.sgd_pass([[0]], [[1.0]], [0], w, 0.1, 0.0)
    assert w == pytest.approx([-0.0012497, 0.025], abs=1e-7)


@pytest.fixture()
def small_batches(spark):
    """Python workers get two rows at a time, so a pass goes over several batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    yield
    spark.conf.set(key, before)


def test_sgd_batches_and_shrink_match_brute_force(spark, small_batches):
    rows = [(7, 1, [0, 2], [1.0, 0.5]), (3, 0, [1], [0.25]), (5, 1, [], []),
            (9, 0, [0, 1, 2], [0.1, 0.2, 0.3]), (1, 1, [2], [1.0])]
    df = _samples(spark, rows)
    for mu in (0.0, 0.3):
        want = brute_pass(rows, 3, 0.5, mu)
        for width in (3, None):
            got = sgd.sequential_sgd(df, width, 0.5, mu).orderBy("feature_id").toPandas()["weight"]
            assert list(got) == pytest.approx(list(want))


def test_sgd_model_train_matches_python_pass(spark, sf0001):
    samples = learning.sgd_samples(spark, sf0001)
    rows = [tuple(r) for r in samples.select("patient_id", "label", "feature_ids", "feature_values").collect()]
    n = learning.vocabulary_size(spark, sf0001)
    want = brute_pass(rows, n, 0.01, 0.0)
    got = learning.sgd_model_train(spark, sf0001).orderBy("feature_id").toPandas()
    assert len(got) == n
    assert list(got["weight"]) == pytest.approx(list(want), abs=1e-12)


def test_one_shard_equals_single_pass(spark, sf0001):
    samples = learning.sgd_samples(spark, sf0001)
    n = learning.vocabulary_size(spark, sf0001)
    a = sgd.sharded_sgd(samples, n, 1).orderBy("feature_id").toPandas()["weight"]
    b = learning.sgd_model_train(spark, sf0001).orderBy("feature_id").toPandas()["weight"]
    assert list(a) == pytest.approx(list(b))


def test_sharded_auc_close_to_single(spark, sf001):
    samples = learning.sgd_samples(spark, sf001)
    n = learning.vocabulary_size(spark, sf001)
    single = evaluation.roc_auc(sgd.score_linear(samples, learning.fit_single_sgd(samples, n))).first()["auc"]
    sharded = evaluation.roc_auc(sgd.score_linear(samples, sgd.sharded_sgd(samples, n, learning.SHARDS))).first()["auc"]
    assert abs(single - sharded) <= 0.05


def test_score_linear_empty_and_unknown(spark):
    df = _samples(spark, [(1, 1, [], []), (2, 0, [5], [1.0]), (3, 1, [0], [2.0])])
    w = spark.createDataFrame([(0, 1.0)], "feature_id int, weight double")
    got = {r["patient_id"]: r for r in sgd.score_linear(df, w).collect()}
    assert got[1]["score"] == 0.5 and got[1]["prediction"] == 0
    assert got[2]["score"] == 0.5
    assert got[3]["score"] == pytest.approx(1 / (1 + math.exp(-2.0)))
    assert got[3]["prediction"] == 1


def test_ensemble_averages_probabilities(spark):
    df = _samples(spark, [(1, 1, [0], [1.0]), (2, 0, [], [])])
    models = spark.createDataFrame([(1, 0, 2.0), (2, 0, -1.0), (3, 1, 5.0)],
                                   "model_id int, feature_id int, weight double")
    got = {r["patient_id"]: r["score"] for r in sgd.score_ensemble(df, models, 3).collect()}
    sig = lambda z: 1 / (1 + math.exp(-z))
    assert got[1] == pytest.approx((sig(2.0) + sig(-1.0) + 0.5) / 3)
    assert got[2] == pytest.approx(0.5)


def test_classification_metrics_known_answer(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 1], [1, 0, 0, 1, 1])), "label int, prediction int")
    r = evaluation.classification_metrics(df).first()
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["auc"] == pytest.approx(7 / 12)
    assert r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(2 / 3)
    assert r["f1"] == pytest.approx(2 / 3)


def test_metrics_one_class_and_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    r = evaluation.classification_metrics(df).first()
    assert r["auc"] is None and r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l != 1]
    tot = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return tot / (len(pos) * len(neg))


def test_roc_auc_known_answer_and_ties(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])), "label int, score double")
    assert evaluation.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    rng = np.random.default_rng(1)
    labels = [int(x) for x in rng.integers(0, 2, 300)]
    scores = [float(x) for x in np.round(rng.random(300), 2)]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    r = evaluation.roc_auc(df).first()
    assert r["auc"] == pytest.approx(_brute_auc(labels, scores))
    assert evaluation.approx_roc_auc(df, bins=50).first()["auc"] == pytest.approx(r["auc"], abs=0.005)
    one = spark.createDataFrame([(1, 0.3)], "label int, score double")
    assert evaluation.roc_auc(one).first()["auc"] is None


def test_roc_curve_points_brute_force(spark):
    labels = [1, 0, 1, 0, 0, 1]
    scores = [0.9, 0.9, 0.5, 0.3, 0.1, 0.3]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df).collect()}
    assert got[None] == (0.0, 0.0)
    for s in set(scores):
        fpr = sum(1 for l, x in zip(labels, scores) if l == 0 and x >= s) / 3
        tpr = sum(1 for l, x in zip(labels, scores) if l == 1 and x >= s) / 3
        assert got[s] == pytest.approx((fpr, tpr))
    assert len(got) == len(set(scores)) + 1


def test_kfold_sizes_and_buckets(spark):
    df = spark.createDataFrame([(i,) for i in [30, 10, 20, 70, 50, 40, 60]], "patient_id long")
    got = sampling.kfold_assign(df, 3).orderBy("patient_id").collect()
    assert [r["fold"] for r in got] == [0, 0, 0, 1, 1, 2, 2]
    bucketed = sampling.kfold_assign(df, 3, rows_per_bucket=2).orderBy("patient_id").collect()
    assert [r["fold"] for r in bucketed] == [0, 0, 0, 1, 1, 2, 2]


def test_shuffle_splits_exact_and_partition_free(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 58)], "patient_id long")
    a = sampling.shuffle_splits(df, rounds=3, test=0.2, seed=9)
    sizes = {r["round"]: r["c"] for r in a.groupBy("round").agg(F.count("*").alias("c")).collect()}
    assert sizes == {0: 12, 1: 12, 2: 12}
    b = sampling.shuffle_splits(df.repartition(7), rounds=3, test=0.2, seed=9, rows_per_bucket=10)
    assert sorted(map(tuple, a.select("round", "patient_id").collect())) == \
        sorted(map(tuple, b.select("round", "patient_id").collect()))


def test_bagging_and_split_repeatable(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 400)], "patient_id long")
    a = sorted(map(tuple, sampling.bagging_samples(df, 5, 0.5).select("model_id", "patient_id").collect()))
    b = sorted(map(tuple, sampling.bagging_samples(df.repartition(5), 5, 0.5)
                   .select("model_id", "patient_id").collect()))
    assert a == b and len(set(a)) == len(a)
    for m in range(1, 6):
        size = sum(1 for x in a if x[0] == m)
        assert abs(size - 199.5) <= 4 * math.sqrt(399 * 0.25)
    s1 = sampling.train_test_split(df).filter("split = 'test'").count()
    assert abs(s1 - 0.2 * 399) <= 4 * math.sqrt(399 * 0.16)


def test_purity_known_answers(spark):
    def expand(counts):
        rows = []
        for cluster, per_class in enumerate(counts):
            for klass, n in enumerate(per_class):
                rows += [(cluster, klass)] * n
        return spark.createDataFrame(rows, "cluster int, class int")
    r = evaluation.purity(expand([(0, 1, 5), (1, 4, 1), (3, 0, 2)])).first()
    assert r["purity"] == pytest.approx(12 / 17) and r["n_patients"] == 17 and r["n_clusters"] == 3
    r = evaluation.purity(expand([(0, 53, 10), (0, 1, 60), (0, 16, 0)])).first()
    assert r["purity"] == pytest.approx(129 / 140)
    assert evaluation.purity(spark.createDataFrame([], "cluster int, class int")).count() == 0


def test_bagged_passes_match_brute_force(spark, small_batches):
    rows = [(i, i % 2, [i % 4, (i * 3) % 5], [0.5, 1.0]) for i in range(1, 40)]
    members = sampling.bagging_samples(_samples(spark, rows), 3, 0.6, seed=1)
    one = sgd.sequential_sgd(members, 5, 0.3, 0.1).orderBy("model_id", "feature_id").toPandas()
    assert list(one["model_id"]) == [m for m in (1, 2, 3) for _ in range(5)]
    picked = {(r["model_id"], r["patient_id"]) for r in members.collect()}
    for m in (1, 2, 3):
        own = [r for r in rows if (m, r[0]) in picked]
        want = brute_pass(own, 5, 0.3, 0.1)
        got = one[one["model_id"] == m].sort_values("feature_id")["weight"]
        assert list(got) == pytest.approx(list(want))


def test_passes_in_blocks_of_patients(spark, monkeypatch):
    """Each block of a large pass starts from the weights of the one before, for every model."""
    rows = [(i, i % 2, [i % 4, 4], [0.5, 0.1 * (i % 7)]) for i in range(60, 0, -1)]
    monkeypatch.setattr(sgd, "PASS_ROWS", 9)
    single = sgd.sequential_sgd(_samples(spark, rows), None, 0.3, 0.1).orderBy("feature_id").toPandas()["weight"]
    assert list(single) == pytest.approx(list(brute_pass(rows, 5, 0.3, 0.1)))
    members = _samples(spark, rows).withColumn("model_id", F.when(F.col("patient_id") < 50, 1).otherwise(2))
    both = sgd.sequential_sgd(members, 5, 0.3, 0.1).toPandas().sort_values(["model_id", "feature_id"])["weight"]
    want = [*brute_pass([r for r in rows if r[0] < 50], 5, 0.3, 0.1), *brute_pass([r for r in rows if r[0] >= 50], 5, 0.3, 0.1)]
    assert list(both) == pytest.approx(want)
    largest, run = [], sgd._ordered_passes
    monkeypatch.setattr(sgd, "_ordered_passes", lambda df, *args: largest.append(df.count()) or run(df, *args))
    sgd.sequential_sgd(_samples(spark, rows), 5)
    assert sum(largest) == 60 and max(largest) <= 18


def test_ensemble_roc_points_match_brute_force(spark, sf0001):
    scored = learning.bagged_ensemble_test(spark, sf0001).toPandas()
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in learning.ensemble_roc_curve_points(spark, sf0001).collect()}
    P = (scored["label"] == 1).sum()
    N = (scored["label"] != 1).sum()
    assert pts[None] == (0.0, 0.0)
    for s in scored["score"].unique():
        tpr = ((scored["score"] >= s) & (scored["label"] == 1)).sum() / P
        fpr = ((scored["score"] >= s) & (scored["label"] != 1)).sum() / N
        assert pts[s] == pytest.approx((fpr, tpr))


def test_approx_auc_close_to_exact_on_tables(spark, sf001):
    scored = learning.sgd_model_test(spark, sf001)
    exact = evaluation.roc_auc(scored).first()
    approx = evaluation.approx_roc_auc(scored).first()
    assert (approx["n_pos"], approx["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(approx["auc"] - exact["auc"]) <= 0.005
