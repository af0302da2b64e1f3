"""Logistic regression by stochastic gradient passes, and linear scoring.

One pass visits samples in ascending patient order from zero weights with no
intercept: ``p = sigmoid(w . x)``, each entry's weight gains
``eta * (label - p) * x_i``, then every weight is multiplied by
``1 - 2 * eta * mu``.  The shrink is carried as one scale factor, so a step
costs only the sample's entries.

A single pass is sequential by nature.  :func:`sequential_sgd` goes through blocks
of consecutive patients, one after the other: a task sorts a model's samples of one
block and folds them batch by batch, starting from the weights of the block before.
:func:`sharded_sgd` runs independent passes on disjoint shards in parallel and
averages them (Zinkevich et al., 2010), the form that scales out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import keyed_uniform, sigmoid
from cohortlab.session import checkpointed, ship_package

PASS_ROWS = 100_000  # samples of one block, more or less

_WEIGHTS = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])


def sgd_pass(ids_list, vals_list, labels, weights: np.ndarray, eta: float, mu: float) -> np.ndarray:
    """One ordered pass over samples given as index arrays, value arrays and
    labels; updates and returns ``weights``."""
    w = weights
    scale = 1.0
    shrink = 1.0 - 2.0 * eta * mu
    for ids, vals, y in zip(ids_list, vals_list, labels):
        if ids is not None and len(ids):
            idx = np.asarray(ids, dtype=np.int64)
            x = np.asarray(vals, dtype=np.float64)
            margin = scale * float(np.dot(w[idx], x))
            p = 1.0 / (1.0 + math.exp(-min(max(margin, -500.0), 500.0)))
            np.add.at(w, idx, eta * (float(y) - p) * x / scale)
        if shrink != 1.0:
            scale *= shrink
            if abs(scale) < 1e-150:
                w *= scale
                scale = 1.0
    if scale != 1.0:
        w *= scale
    return w


def _ordered_passes(samples: DataFrame, n_features: int, eta: float, mu: float, start: dict[int, np.ndarray] | None = None) -> DataFrame:
    """One pass for each ``model_id`` over its samples in patient order, from the
    weights in ``start`` or from zero."""
    start = start or {}
    ship_package(samples.sparkSession)

    def weight_rows(model_id, w):
        return pd.DataFrame({"model_id": np.full(n_features, model_id, dtype=np.int32),
                             "feature_id": np.arange(n_features, dtype=np.int32),
                             "weight": w})

    def run(batches):
        current, w = None, None
        for batch in batches:
            for model_id, part in batch.groupby("model_id", sort=False):
                if model_id != current:
                    if current is not None:
                        yield weight_rows(current, w)
                    current, w = model_id, np.array(start.get(model_id, np.zeros(n_features)))
                w = sgd_pass(part["feature_ids"], part["feature_values"], part["label"], w, eta, mu)
        if current is not None:
            yield weight_rows(current, w)

    data = samples.select(F.col("model_id").cast("int").alias("model_id"), "patient_id",
                          F.col("label").cast("int").alias("label"),
                          F.col("feature_ids").cast("array<int>").alias("feature_ids"),
                          F.col("feature_values").cast("array<double>").alias("feature_values"))
    return (data.repartition("model_id").sortWithinPartitions("model_id", "patient_id")
            .mapInPandas(run, _WEIGHTS))


def sample_shape(samples: DataFrame) -> tuple[int, int]:
    """``(rows, vector width)`` in one pass: width is the largest index + 1."""
    row = samples.agg(F.count(F.lit(1)).alias("n"),
                      F.max(F.array_max(F.col("feature_ids"))).alias("m")).first()
    return int(row["n"]), (0 if row["m"] is None else int(row["m"]) + 1)


def sequential_sgd(samples: DataFrame, n_features: int | None = None, eta: float = 0.01,
                   mu: float = 0.0) -> DataFrame:
    """Exact single passes, one per ``model_id`` (0 when the column is absent):
    ``model_id, feature_id, weight`` for every model that has samples.

    The passes run at once and their weights are kept as a stage table, since
    scoring reads them more than once.  ``n_features`` defaults to the largest
    index in the samples plus one.
    """
    if "model_id" not in samples.columns:
        samples = samples.withColumn("model_id", F.lit(0))
    if n_features is None:
        samples = checkpointed(samples, "sgd-samples")
        _, n_features = sample_shape(samples)
    n_blocks = math.ceil(samples.count() / PASS_ROWS)
    if n_blocks <= 1:
        return checkpointed(_ordered_passes(samples, n_features, eta, mu), "sgd-weights")
    blocks = checkpointed(samples.repartitionByRange(n_blocks, "patient_id").withColumn("_block", F.spark_partition_id()), "sgd-blocks")
    weights: dict[int, np.ndarray] = {}
    for block in range(n_blocks):
        after = _ordered_passes(blocks.where(F.col("_block") == block), n_features, eta, mu, weights).toPandas()
        for model_id, rows in after.groupby("model_id"):
            weights[int(model_id)] = rows.sort_values("feature_id")["weight"].to_numpy()
    rows = pd.concat([pd.DataFrame({"model_id": m, "feature_id": np.arange(n_features), "weight": w}) for m, w in weights.items()])
    return checkpointed(samples.sparkSession.createDataFrame(rows, _WEIGHTS), "sgd-weights")


def sharded_sgd(samples: DataFrame, n_features: int, shards: int, eta: float = 0.01,
                mu: float = 0.0, seed: int = 6505) -> DataFrame:
    """Parallel passes on ``shards`` disjoint, repeatable shards (keyed hash of
    the patient), averaged per feature: ``feature_id, weight``.  With one
    shard it is the exact single pass.  Raise ``shards`` with the cluster."""
    if shards <= 1:
        return sequential_sgd(samples, n_features, eta, mu).select("feature_id", "weight")
    sharded = samples.withColumn(
        "model_id", F.floor(keyed_uniform(seed, F.lit("shard"), "patient_id") * shards).cast("int"))
    per_shard = _ordered_passes(sharded, n_features, eta, mu)
    return (per_shard.groupBy("feature_id")
            .agg((F.sum("weight") / F.lit(float(shards))).alias("weight")))


def dense_models(weights: DataFrame, model_ids: list[int], n_features: int) -> DataFrame:
    """Every (model, feature) pair, 0.0 where a model was never trained."""
    spark = weights.sparkSession
    grid = (spark.createDataFrame([(int(m),) for m in model_ids], "model_id int")
            .select("model_id", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))).alias("feature_id")))
    return (grid.join(weights, ["model_id", "feature_id"], "left")
            .select("model_id", F.col("feature_id").cast("int"),
                    F.coalesce("weight", F.lit(0.0)).alias("weight")))


def _entries(samples: DataFrame) -> DataFrame:
    return samples.select("patient_id", "label", F.explode(F.arrays_zip(
        F.col("feature_ids").cast("array<int>").alias("i"),
        F.col("feature_values").alias("v"))).alias("e"))


def score_linear(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Sigmoid of the weighted sum per sample; an index without a weight adds 0
    and an empty sample scores 0.5.  ``patient_id, label, score, prediction``."""
    w = weights.select(F.col("feature_id").alias("i"), "weight")
    sums = (_entries(samples).select("patient_id", F.col("e.i").alias("i"), F.col("e.v").alias("v"))
            .join(w, "i", "inner")
            .groupBy("patient_id").agg(F.sum(F.col("weight") * F.col("v")).alias("_s")))
    scored = samples.select("patient_id", "label").join(sums, "patient_id", "left")
    score = sigmoid(F.coalesce(F.col("_s"), F.lit(0.0)))
    return scored.select("patient_id", F.col("label").cast("int"), score.alias("score"),
                         F.when(score > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def score_ensemble(samples: DataFrame, models: DataFrame, n_models: int) -> DataFrame:
    """Mean of the members' probabilities.  A member with no matching weight
    for a sample (or an empty sample) contributes 0.5."""
    w = models.select("model_id", F.col("feature_id").alias("i"), "weight")
    per_member = (_entries(samples).select("patient_id", F.col("e.i").alias("i"), F.col("e.v").alias("v"))
                  .join(w, "i", "inner")
                  .groupBy("patient_id", "model_id").agg(F.sum(F.col("weight") * F.col("v")).alias("_s"))
                  .withColumn("_p", sigmoid(F.col("_s")))
                  .groupBy("patient_id").agg(F.sum("_p").alias("_psum"), F.count(F.lit(1)).alias("_m")))
    scored = samples.select("patient_id", "label").join(per_member, "patient_id", "left")
    score = ((F.coalesce("_psum", F.lit(0.0)) + (F.lit(n_models) - F.coalesce("_m", F.lit(0))) * 0.5)
             / F.lit(float(n_models)))
    return scored.select("patient_id", F.col("label").cast("int"), score.alias("score"),
                         F.when(score > 0.5, 1).otherwise(0).cast("int").alias("prediction"))
