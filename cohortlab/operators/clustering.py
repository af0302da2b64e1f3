"""Scaling, projection and clustering of patient vectors with ``pyspark.ml``,
plus the incremental k-means update used on streams.

Vectors are standardised once (mean 0, sample standard deviation 1, constant
features 0) and projected onto their top principal components; clusterers
then run on the projections.  The fitted scaler and components are kept in
a ``PipelineModel`` so new raw vectors can be projected the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.features import to_ml_vector

SEED = 6250
K = 3
MAX_ITER = 20
N_COMPONENTS = 10


def vectors(df: DataFrame, size_col: str = "n_features") -> DataFrame:
    """Adds the sparse ``features`` vector of an index/value-array frame."""
    return df.withColumn("features", to_ml_vector(size_col))


def fit_projection(vecs: DataFrame, n_features: int, k: int = N_COMPONENTS) -> PipelineModel:
    """Scaler plus PCA with ``min(k, n_features)`` components.  The covariance
    matrix is n_features squared and lives on the driver, like the model.

    A fit leaves the components' signs open; the last stage settles them by making
    each one's largest loading positive, so that every fit to the same rows agrees.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    pca = PCA(k=max(1, min(k, n_features)), inputCol="scaled", outputCol="components")
    fitted = Pipeline(stages=[scaler, pca]).fit(vecs).stages
    signs = [1.0 if column[np.abs(column).argmax()] >= 0 else -1.0 for column in fitted[1].pc.toArray().T]
    return PipelineModel([*fitted, ElementwiseProduct(scalingVec=Vectors.dense(signs), inputCol="components", outputCol="projected")])


def projection_bundle(index: DataFrame, model: PipelineModel) -> DataFrame:
    """What it takes to project raw features later: ``index`` with ``mean``, ``deviation`` and
    ``loadings`` (one for each component) of every feature."""
    scaler, pca, signs = model.stages
    loadings = pca.pc.toArray() * signs.getScalingVec().toArray()
    mean, deviation = scaler.mean.toArray(), scaler.std.toArray()
    rows = [(i, float(m), float(d), row) for i, (m, d, row) in enumerate(zip(mean, deviation, loadings.tolist()))]
    fitted = index.sparkSession.createDataFrame(rows, "feature_id int, mean double, deviation double, loadings array<double>")
    return index.join(fitted, "feature_id")


def project_features(features: DataFrame, bundle: DataFrame) -> DataFrame:
    """``patient_id, component, value`` of raw ``patient_id, family, feature, value`` rows.

    Absent features count as 0 and unknown ones are ignored.  Since most entries are
    absent, a patient starts from the projection of an all-zero vector and only the
    features at hand are added; no dense vector is made.
    """
    step = F.when(F.col("deviation") > 0, F.lit(1.0) / F.col("deviation")).otherwise(0.0)
    bundle = bundle.withColumn("loadings", F.transform("loadings", lambda w: w * step))
    k = bundle.agg(F.max(F.size("loadings"))).first()[0] or 0
    zero = bundle.agg(*[F.coalesce(-F.sum(F.col("mean") * F.col("loadings")[j]), F.lit(0.0)) for j in range(k)]).first() if k else []
    known = features.join(bundle.select("family", "feature", "loadings"), ["family", "feature"], "left")
    sums = known.groupBy("patient_id").agg(*[
        (F.coalesce(F.sum(F.col("value") * F.col("loadings")[j]), F.lit(0.0)) + F.lit(zero[j])).alias(f"c{j}") for j in range(k)])
    return sums.select("patient_id", F.posexplode(F.array(*[F.col(f"c{j}") for j in range(k)])).alias("component", "value"))


def standardize(vecs: DataFrame) -> DataFrame:
    """Dense standardised vectors: ``patient_id, scaled``."""
    model = StandardScaler(inputCol="features", outputCol="scaled", withMean=True,
                           withStd=True).fit(vecs)
    return model.transform(vecs).select("patient_id", "scaled")


def long_form(df: DataFrame, vector_col: str, index_name: str) -> DataFrame:
    """One row per patient and vector position: ``patient_id, <index_name>, value``."""
    return df.select("patient_id", F.posexplode(vector_to_array(vector_col)).alias(index_name, "value")) \
        .withColumn(index_name, F.col(index_name).cast("int"))


def kmeans(points: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
           features_col: str = "projected"):
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col,
                   predictionCol="cluster").fit(points)
    return model, model.transform(points).withColumn("cluster", F.col("cluster").cast("int"))


def gaussian_mixture(points: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
                     features_col: str = "projected"):
    model = GaussianMixture(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col,
                            predictionCol="cluster", probabilityCol="posterior").fit(points)
    out = model.transform(points).withColumn("cluster", F.col("cluster").cast("int")) \
        .withColumn("probability", F.array_max(vector_to_array("posterior")))
    return model, out


# --- Incremental (streaming) k-means --------------------------------------

def random_centres(k: int, dim: int, seed: int = SEED, weight: float = 0.5):
    """``k`` Gaussian random starting centres, each with the given weight."""
    rng = np.random.RandomState(seed)
    return [(i, rng.normal(size=dim).tolist(), float(weight)) for i in range(k)]


def nearest_centre(point: Column, centres) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lowest index;
    centres are literals, so this stays a JVM expression."""
    dists = []
    for _, c, _ in centres:
        terms = [F.pow(point[j] - F.lit(float(v)), 2) for j, v in enumerate(c)]
        d = terms[0]
        for t in terms[1:]:
            d = d + t
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def update_centres(batch: DataFrame, centres, decay: float = 1.0, unit: str = "points",
                   point_col: str = "point"):
    """One streaming k-means step.

    Each point joins its nearest centre; a centre ``c`` of weight ``n`` that
    receives ``m`` points summing to ``s`` becomes weight ``n*d + m`` and
    centre ``(c*n*d + s) / (n*d + m)``, with ``d = decay ** rows`` for the
    'points' unit and ``d = decay`` for 'batches'.  Only the k per-cluster
    sums reach the driver.
    """
    dim = len(centres[0][1])
    assigned = batch.select(nearest_centre(F.col(point_col), centres).alias("c"), F.col(point_col).alias("p"))
    sums = assigned.groupBy("c").agg(
        F.count(F.lit(1)).alias("m"),
        *[F.sum(F.col("p")[j]).alias(f"s{j}") for j in range(dim)]).collect()
    return _moved(centres, {r["c"]: (r["m"], np.array([r[f"s{j}"] for j in range(dim)], dtype=np.float64)) for r in sums}, decay, unit)


def _moved(centres, joined: dict, decay: float, unit: str):
    """The centres after the points in ``joined``: how many joined a centre, and their sum."""
    d = decay ** sum(m for m, _ in joined.values()) if unit == "points" else decay
    out = []
    for cid, c, n in centres:
        m, s = joined.get(cid, (0, None))
        nd = n * d
        new_n = nd + m
        if s is None or new_n == 0:
            out.append((cid, [float(x) for x in c], float(new_n)))
            continue
        out.append((cid, ((np.asarray(c) * nd + s) / new_n).tolist(), float(new_n)))
    return out


def updates_in_turn(points: np.ndarray, centres, every: int, decay: float = 1.0, unit: str = "points"):
    """The centres after each ``every`` of the points, as :func:`update_centres` and
    :func:`split_dying` give them one batch after the other."""
    for start in range(0, len(points), every):
        part = points[start:start + every]
        places = np.array([c for _, c, _ in centres])
        near = ((part[:, None, :] - places) ** 2).sum(axis=2).argmin(axis=1)
        joined = {int(c): (int((near == c).sum()), part[near == c].sum(axis=0)) for c in np.unique(near)}
        centres = split_dying(_moved(centres, joined, decay, unit))
        yield centres


def split_dying(centres, least_share: float = 1e-8):
    """While the lightest centre weighs less than ``least_share`` of the heaviest, it
    moves right next to the heaviest, and both take half of their joint weight.

    A centre that no point comes near would otherwise be lost for good.
    """
    out = [(cid, list(c), n) for cid, c, n in centres]
    while len(out) > 1:
        heavy = max(range(len(out)), key=lambda i: out[i][2])
        light = min(range(len(out)), key=lambda i: out[i][2])
        if out[light][2] >= least_share * out[heavy][2]:
            break
        place, half = np.asarray(out[heavy][1]), (out[heavy][2] + out[light][2]) / 2
        gap = 1e-7 * np.maximum(np.abs(place), 1.0)
        out[heavy] = (out[heavy][0], (place + gap).tolist(), half)
        out[light] = (out[light][0], (place - gap).tolist(), half)
    return out


def assign_points(points: DataFrame, centres, point_col: str = "point") -> DataFrame:
    return points.withColumn("cluster", nearest_centre(F.col(point_col), centres))
