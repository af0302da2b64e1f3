"""Queries over the patient event log and death records.

Each function takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame.  They share the operators in
:mod:`cohortlab.operators`, so the plans are the same ones the file-writing
jobs in :mod:`cohortlab.plans.jobs` run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import keyed_uniform
from cohortlab.operators import cohorts, features, stats
from cohortlab.session import checkpointed
from cohortlab.sources import tables

SPLIT_SEED = 6505
TEST_SHARE = 0.2


def _base(spark: SparkSession, data_dir: str):
    valid = cohorts.valid_events(tables.events(spark, data_dir))
    dead = cohorts.deceased(tables.mortality(spark, data_dir))
    return valid, dead


EVENT_COLS = ["patient_id", "event_id", "event_description", "event_date", "value"]


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event with its patient's label (1 dead, 0 alive)."""
    valid, dead = _base(spark, data_dir)
    return (cohorts.label_events(valid, dead)
            .select("patient_id", "event_id", "event_date", "value", "label"))


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of patients without a death."""
    valid, dead = _base(spark, data_dir)
    return cohorts.alive_events(valid, dead).select(*EVENT_COLS)


def dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of dead patients, never multiplied by repeated death rows."""
    valid, dead = _base(spark, data_dir)
    return cohorts.dead_events(valid, dead).select(*EVENT_COLS)


def patient_index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction date per patient: death minus 30 days, else the last event."""
    valid, dead = _base(spark, data_dir)
    return cohorts.index_dates(valid, dead)


def aligned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its day offset before the patient's index date."""
    valid, dead = _base(spark, data_dir)
    aligned = cohorts.align_to_index(valid, cohorts.index_dates(valid, dead))
    return aligned.select("patient_id", "event_id", "value", "label", "days_before_index")


def windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.windowed_events(tables.events(spark, data_dir), tables.mortality(spark, data_dir))


def observation_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events inside the 2000-day window ending at the index date, values present."""
    return windowed(spark, data_dir).select("patient_id", "event_id", "value", "event_date", "label")


def code_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed occurrences per patient and code."""
    return features.count_features(windowed(spark, data_dir))


def lab_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value, mean and yearly trend of each patient's lab tests in the window."""
    labs = cohorts.filter_family(windowed(spark, data_dir), "LAB").where(F.abs("value") < float("inf"))
    return features.value_trends(labs)


def code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct windowed codes numbered from 0 in byte order."""
    return features.build_vocabulary(windowed(spark, data_dir))


def staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts per patient, label and code, written once to the
    scratch folder: they feed both the vocabulary and the features, so the
    event log is scanned a single time."""
    return checkpointed(features.count_features(windowed(spark, data_dir),
                                                key_cols=("patient_id", "label", "event_id")),
                        "code-counts")


def normalized_features(spark: SparkSession, data_dir: str):
    """``(vocabulary, max-normalised features)`` over the derived vocabulary."""
    counts = staged_counts(spark, data_dir)
    vocab = features.build_vocabulary(counts)
    return vocab, features.max_normalize(features.encode_features(counts, vocab))


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts with each code replaced by its vocabulary number."""
    counts = staged_counts(spark, data_dir)
    return (features.encode_features(counts, features.build_vocabulary(counts))
            .select("patient_id", "feature_id", "count"))


def max_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded counts divided by each feature's largest count."""
    return normalized_features(spark, data_dir)[1].select("patient_id", "feature_id", "value")


def patient_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index-sorted sparse vector per patient plus the vocabulary size."""
    vocab, norm = normalized_features(spark, data_dir)
    size = vocab.count()
    return features.assemble_vectors(norm).select(
        "patient_id", "feature_ids", "feature_values", F.lit(size).cast("int").alias("size"))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of patients with at least one windowed event."""
    return features.patient_labels(windowed(spark, data_dir))


def discharge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, max-normalised samples over a vocabulary derived from the data:
    ``patient_id, label, feature_ids array<int>, feature_values``."""
    _, norm = normalized_features(spark, data_dir)
    return features.assemble_vectors(norm, group_cols=("patient_id", "label"))


def discharge_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge samples with a repeatable train/test split (about a fifth test)."""
    samples = discharge_samples(spark, data_dir)
    return samples.withColumn(
        "split", F.when(keyed_uniform(SPLIT_SEED, "patient_id") < TEST_SHARE, "test").otherwise("train"))


def heart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts per patient and supplied-map index (unknown codes dropped)."""
    win = windowed(spark, data_dir)
    counts = features.count_features(win, key_cols=("patient_id", "label", "event_id"))
    fmap = tables.read_table(spark, data_dir, "feature_map")
    return features.encode_features(counts, fmap, id_col="idx",
                                    vocab_code_col="event_id", vocab_id_col="idx")


def heart_samples(spark: SparkSession, data_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """Samples indexed by the supplied code map: ``feature_ids array<bigint>``.
    ``counts`` may pass in :func:`heart_counts` already computed."""
    counts = heart_counts(spark, data_dir) if counts is None else counts
    norm = features.max_normalize(counts, key_col="idx")
    return features.assemble_vectors(norm, group_cols=("patient_id", "label"), id_col="idx")


def heart_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return heart_samples(spark, data_dir).select("patient_id", "label", "feature_ids", "feature_values")


def unlabeled_patient_features(spark: SparkSession, data_dir: str,
                               training_counts: DataFrame | None = None) -> DataFrame:
    """Features of new patients, scaled by the training maxima per code
    (from ``training_counts``, the :func:`heart_counts`, when given)."""
    new = tables.read_table(spark, data_dir, "scoring_events")
    valid = cohorts.drop_missing(cohorts.valid_events(new))
    counts = features.count_features(valid)
    fmap = tables.read_table(spark, data_dir, "feature_map")
    enc = features.encode_features(counts, fmap, id_col="idx",
                                   vocab_code_col="event_id", vocab_id_col="idx")
    training_counts = heart_counts(spark, data_dir) if training_counts is None else training_counts
    train_max = features.feature_maxima(training_counts, "idx", "count")
    norm = features.max_normalize(enc, key_col="idx", maxima=train_max)
    return features.assemble_vectors(norm, id_col="idx")


def patient_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient counts, distinct days, first/last dates, record length, label."""
    valid, dead = _base(spark, data_dir)
    return stats.patient_profile(valid, dead)


def heart_cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-versus-alive averages, minima and maxima of the profile numbers."""
    return stats.cohort_summary(patient_event_profile(spark, data_dir))


def top_codes_by_cohort(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent codes per cohort and family."""
    valid, dead = _base(spark, data_dir)
    return stats.top_codes(valid, dead, k)


def approx_top_codes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Most frequent codes per family and cohort for very large logs, from a sketch."""
    valid, dead = _base(spark, data_dir)
    return stats.approx_top_codes(valid, dead, k)


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the profile numbers per cohort."""
    return stats.approx_quantiles(patient_event_profile(spark, data_dir))


def death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deceased patient: earliest death, count, latest arrival."""
    return cohorts.deceased(tables.mortality(spark, data_dir)).select(
        "patient_id", "death_date", "n_records", "last_recorded_at")
