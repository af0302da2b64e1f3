"""Sampling, SGD logistic models, ensembles and their evaluation.

Samples come from :mod:`cohortlab.plans.mortality`: the discharge samples
(vocabulary derived from the data) feed the SGD models; the heart samples
(supplied code map) feed the fold and hold-out assignments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import evaluation, features, sampling, sgd
from cohortlab.plans import mortality
from cohortlab.session import checkpointed

ETA = 0.01
MU = 0.0
N_MODELS = 5
BAG_RATIO = 0.5
SHARDS = 16


def sgd_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All discharge samples (the split is ignored for model fitting)."""
    return mortality.discharge_samples(spark, data_dir)


def vocabulary_size(spark: SparkSession, data_dir: str) -> int:
    return features.build_vocabulary(mortality.windowed(spark, data_dir)).count()


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample to 'test' with probability 0.2 (seed 6505), else 'train'."""
    return sampling.train_test_split(sgd_samples(spark, data_dir)).select("patient_id", "split")


def bagging_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble membership: each sample joins each of 5 members with probability 0.5."""
    return (sampling.bagging_samples(sgd_samples(spark, data_dir), N_MODELS, BAG_RATIO)
            .select("model_id", "patient_id"))


def kfold_assignments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous folds of the heart samples in patient order."""
    return sampling.kfold_assign(mortality.heart_samples(spark, data_dir).select("patient_id"), k).select("patient_id", "fold")


def shuffle_split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent hold-out sets of exactly ceil(0.2 n) heart samples."""
    return sampling.shuffle_splits(mortality.heart_samples(spark, data_dir).select("patient_id")).select("round", "patient_id")


def fit_single_sgd(samples: DataFrame, n_features: int | None = None) -> DataFrame:
    return sgd.sequential_sgd(samples, n_features, ETA, MU).select("feature_id", "weight")


def sgd_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered SGD pass over all samples: a weight per vocabulary index.
    Every vocabulary code occurs in some sample, so the vector width taken
    from the samples is the vocabulary size."""
    return fit_single_sgd(sgd_samples(spark, data_dir))


def scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single SGD model by code: ``event_id, weight, largest_count``.

    A code's feature value is a patient's count over the code's largest training
    count, so this is all that it takes to score raw events."""
    counts = mortality.staged_counts(spark, data_dir)
    vocab = features.build_vocabulary(counts)
    encoded = features.encode_features(counts, vocab)
    samples = features.assemble_vectors(features.max_normalize(encoded), group_cols=("patient_id", "label"))
    largest = features.feature_maxima(encoded, "feature_id", "count").withColumnRenamed("_max", "largest_count")
    return (vocab.join(fit_single_sgd(samples), "feature_id").join(largest, "feature_id")
            .select(F.col("feature").alias("event_id"), "weight", "largest_count"))


def sgd_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every sample under the single SGD model."""
    samples = checkpointed(sgd_samples(spark, data_dir), "samples")
    return sgd.score_linear(samples, fit_single_sgd(samples))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(sgd_model_test(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(sgd_model_test(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(sgd_model_test(spark, data_dir))


def sgd_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(sgd_model_test(spark, data_dir))


def sharded_sgd_logistic(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Averaged weights of parallel passes over disjoint shards."""
    samples = checkpointed(sgd_samples(spark, data_dir))
    _, width = sgd.sample_shape(samples)
    return sgd.sharded_sgd(samples, width, shards, ETA, MU)


def fit_bagged(members: DataFrame, n_features: int, n_models: int = N_MODELS) -> DataFrame:
    """One exact pass per member over its own samples; untrained members are all zeros."""
    trained = sgd.sequential_sgd(members, n_features, ETA, MU)
    return sgd.dense_models(trained, list(range(1, n_models + 1)), n_features)


def bagged_sgd_train(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = checkpointed(sgd_samples(spark, data_dir))
    _, width = sgd.sample_shape(samples)
    members = sampling.bagging_samples(samples, N_MODELS, BAG_RATIO)
    return fit_bagged(members, width)


def bagged_ensemble_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample scored by the mean probability of the ensemble members."""
    samples = checkpointed(sgd_samples(spark, data_dir), "samples")
    members = sampling.bagging_samples(samples, N_MODELS, BAG_RATIO)
    models = sgd.sequential_sgd(members, None, ETA, MU)
    return sgd.score_ensemble(samples, models, N_MODELS)


def ensemble_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the bagged ensemble's mean-probability scores."""
    return evaluation.roc_auc(bagged_ensemble_test(spark, data_dir))


def ensemble_roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the bagged ensemble's scores, one per distinct score plus the origin."""
    return evaluation.roc_curve(bagged_ensemble_test(spark, data_dir))
