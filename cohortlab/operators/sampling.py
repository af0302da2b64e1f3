"""Repeatable sampling and splitting of samples.

Every random choice is a keyed draw (see
:func:`cohortlab.functions.columns.keyed_uniform`): a function of the seed and
the row's key only, so results never change with partitioning, retries or
row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import keyed_uniform
from cohortlab.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running_totals
from cohortlab.session import checkpointed

DEFAULT_SEED = 6505


def train_test_split(samples: DataFrame, test: float = 0.2, seed: int = DEFAULT_SEED,
                     key: str = "patient_id") -> DataFrame:
    """Adds ``split``: 'test' with probability ``test``, independently per row."""
    return samples.withColumn(
        "split", F.when(keyed_uniform(seed, key) < F.lit(test), "test").otherwise("train"))


def bagging_samples(samples: DataFrame, n_models: int = 5, ratio: float = 0.5,
                    seed: int = DEFAULT_SEED, key: str = "patient_id") -> DataFrame:
    """One row per (model_id, sample) membership: each sample joins each model
    1..n_models independently with probability ``ratio``, at most once."""
    exploded = samples.withColumn("model_id", F.explode(F.sequence(F.lit(1), F.lit(n_models))))
    return (exploded.filter(keyed_uniform(seed, "model_id", key) < F.lit(ratio))
            .withColumn("model_id", F.col("model_id").cast("int")))


def fold_of(position, n: int, k: int):
    """Fold of a 0-based position: the first ``n mod k`` folds hold one more row."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return F.when(position < big, F.floor(position / (q + 1))) \
        .otherwise(F.lit(r) + F.floor((position - big) / q)).cast("int")


def kfold_assign(samples: DataFrame, k: int = 5, key: str = "patient_id",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Contiguous, unshuffled folds in key order: adds ``fold`` (0-based)."""
    samples = checkpointed(samples)
    n = samples.count()
    ranked = running_totals(samples, [F.col(key).asc()], index_col="_pos",
                            rows_per_bucket=rows_per_bucket, n_rows=n)
    return ranked.withColumn("fold", fold_of(F.col("_pos"), n, k)).drop("_pos")


def shuffle_splits(samples: DataFrame, rounds: int = 5, test: float = 0.2,
                   seed: int = DEFAULT_SEED, key: str = "patient_id",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each round, exactly ``ceil(test * n)`` held-out samples chosen by the
    smallest keyed draws of that round: ``round, <key>`` plus sample columns."""
    samples = checkpointed(samples)
    n = samples.count()
    m = math.ceil(test * n)
    exploded = (samples.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
                .withColumn("round", F.col("round").cast("int"))
                .withColumn("_u", keyed_uniform(seed, "round", key)))
    ranked = running_totals(exploded, [F.col("_u").asc(), F.col(key).asc()],
                            partition_by=["round"], index_col="_pos",
                            rows_per_bucket=rows_per_bucket, n_rows=n * rounds)
    return ranked.filter(F.col("_pos") < m).drop("_pos", "_u")
