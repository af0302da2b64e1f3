"""Sparse features: counts, vocabulary, encoding, max normalisation and
per-patient vectors in coordinate-array form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT

from cohortlab.operators.ordering import dense_index


def count_features(events: DataFrame, key_cols=("patient_id", "event_id"),
                   count_col: str = "count") -> DataFrame:
    """Occurrences per patient and code; values are ignored beyond being present."""
    return events.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_col))


def build_vocabulary(features: DataFrame, code_col: str = "event_id",
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Distinct codes numbered from 0 in byte order, without gaps:
    ``feature_id int, feature string``."""
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    voc = dense_index(features.select(F.col(code_col).alias("feature")), ["feature"],
                      "feature_id", **kw)
    return voc.select("feature_id", "feature")


def encode_features(features: DataFrame, vocabulary: DataFrame,
                    code_col: str = "event_id", id_col: str = "feature_id",
                    vocab_code_col: str = "feature", vocab_id_col: str = "feature_id") -> DataFrame:
    """Replace each code by its number (inner join: unknown codes are dropped).
    The vocabulary is code-sized; adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise."""
    voc = vocabulary.select(F.col(vocab_code_col).alias(code_col), F.col(vocab_id_col).alias(id_col))
    return features.join(voc, code_col, "inner").drop(code_col)


def feature_maxima(features: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return features.groupBy(key_col).agg(F.max(value_col).alias("_max"))


def max_normalize(features: DataFrame, key_col: str = "feature_id", value_col: str = "count",
                  out_col: str = "value", maxima: DataFrame | None = None) -> DataFrame:
    """Divide each value by its feature's maximum over patients.  ``maxima``
    (``key_col, _max``) may come from another table, e.g. training data; a
    feature missing there falls back to its maximum in ``features``."""
    own = feature_maxima(features, key_col, value_col)
    if maxima is not None:
        own = (own.withColumnRenamed("_max", "_own")
               .join(maxima.withColumnRenamed("_max", "_given"), key_col, "left")
               .select(key_col, F.coalesce("_given", "_own").alias("_max")))
    return (features.join(own, key_col, "inner")
            .withColumn(out_col, F.try_divide(F.col(value_col).cast("double"), F.col("_max").cast("double")))
            .drop("_max"))


def assemble_vectors(features: DataFrame, group_cols=("patient_id",), id_col: str = "feature_id",
                     value_col: str = "value", ids_out: str = "feature_ids",
                     values_out: str = "feature_values") -> DataFrame:
    """One index-sorted sparse vector per group, as two aligned arrays.

    A patient's list holds at most one entry per feature, so it is bounded by
    the vocabulary size however many events the patient has.
    """
    pairs = (features.groupBy(*group_cols)
             .agg(F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("i"),
                                                       F.col(value_col).cast("double").alias("v"))))
                  .alias("_pairs")))
    return pairs.select(*group_cols,
                        F.transform("_pairs", lambda p: p["i"]).alias(ids_out),
                        F.transform("_pairs", lambda p: p["v"]).alias(values_out))


def patient_labels(windowed: DataFrame) -> DataFrame:
    """Distinct (patient_id, label) of patients that keep a windowed event."""
    return windowed.select("patient_id", "label").distinct()


def attach_labels(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    return vectors.join(labels, "patient_id", "inner")


_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def to_ml_vector(size, ids: str = "feature_ids", values: str = "feature_values") -> "F.Column":
    """A ``pyspark.ml`` sparse vector column built JVM-side from index and
    value arrays (via the vector type's JSON form), without a Python UDF."""
    size_col = F.lit(int(size)) if isinstance(size, int) else F.col(size)
    body = F.struct(F.lit(0).alias("type"), size_col.cast("int").alias("size"),
                    F.col(ids).cast("array<int>").alias("indices"),
                    F.col(values).cast("array<double>").alias("values"))
    return F.from_json(F.to_json(F.struct(body.alias("v"))), _VECTOR_JSON)["v"]


def value_trends(events: DataFrame, days_col: str = "days_before_index") -> DataFrame:
    """Latest value, mean and yearly trend of each patient's measurements by code.

    ``events`` are windowed, so a patient and code have at most one entry for each
    day of the window once days are added up; only these entries are gathered.
    ``last_value`` is the mean of the latest day.  ``slope_per_year`` is the
    least-squares slope over time, null if all values are of one day.
    """
    keys = ["patient_id", "event_id", "label"]
    daily = events.groupBy(*keys, F.col(days_col).alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    days = F.array_sort(F.collect_list(F.struct("day", "n", "total"))).alias("days")
    add = lambda term: F.aggregate("days", F.lit(0.0), lambda sum_, d: sum_ + term(d))
    # Centred on the means, so that a constant added to all values cancels out.
    time, gap = lambda d: F.col("mean_day") - d["day"], lambda d: d["total"] - d["n"] * F.col("mean_value")
    latest = F.col("days")[0]
    return (daily.groupBy(*keys).agg(F.sum("n").alias("n_values"), days)
            .withColumn("mean_value", add(lambda d: d["total"]) / F.col("n_values"))
            .withColumn("mean_day", add(lambda d: d["day"] * d["n"]) / F.col("n_values"))
            .select(*keys, "n_values", (latest["total"] / latest["n"]).alias("last_value"), latest["day"].alias("days_since_last"), "mean_value",
                    F.when(F.size("days") > 1, 365.25 * add(lambda d: time(d) * gap(d)) / add(lambda d: d["n"] * time(d) * time(d)))
                    .alias("slope_per_year")))
