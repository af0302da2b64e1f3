"""Model evaluation: confusion metrics, ROC points and areas, and purity."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.ordering import running_totals
from cohortlab.session import checkpointed


def classification_metrics(pred: DataFrame, by=(), label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy, hard-prediction AUC ((TPR + TNR) / 2, NULL with one class),
    precision, recall and F1 for class 1 (0 on a zero denominator), from one
    aggregate of the four confusion counts."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1
    counts = pred.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    auc = F.when((tp + fn > 0) & (tn + fp > 0), (tp / (tp + fn) + tn / (tn + fp)) / 2)
    return counts.select(*by, (F.when(n > 0, (tp + tn) / n)).alias("accuracy"), auc.alias("auc"),
                         prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))


def _class_totals(scored: DataFrame, label: str) -> tuple[int, int]:
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"),
                     F.count_if(F.col(label) != 1).alias("n")).first()
    return int(row["p"]), int(row["n"])


def _score_histogram(scored: DataFrame, score: str, label: str) -> DataFrame:
    return (scored.groupBy(F.col(score).alias("s"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def _histogram_and_totals(scored: DataFrame, score: str, label: str):
    """The per-score histogram (checkpointed: it is read several times) with
    its row count and class totals, from one pass over the scores."""
    hist = _score_histogram(scored, score, label)
    hist = checkpointed(hist)
    row = hist.agg(F.count(F.lit(1)).alias("k"), F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return hist, int(row["k"]), int(row["p"] or 0), int(row["n"] or 0)


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One point per distinct score s (rates of rows scoring >= s) plus the
    origin with a NULL threshold: ``threshold, fpr, tpr``.  Running totals run
    over range buckets of scores, not one task."""
    hist, k, P, N = _histogram_and_totals(scored, score, label)
    cum = running_totals(hist, [F.col("s").desc()], sums={"tp": F.col("pos"), "fp": F.col("neg")},
                         n_rows=k)
    rate = lambda c, total: (F.col(c) / F.lit(float(total))) if total else F.lit(None).cast("double")
    points = cum.select(F.col("s").cast("double").alias("threshold"),
                        rate("fp", N).alias("fpr"), rate("tp", P).alias("tpr"))
    spark = scored.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return points.unionByName(origin)


def _auc_from_histogram(hist: DataFrame, P: int, N: int, spark: SparkSession,
                        n_rows: int | None = None) -> DataFrame:
    schema = "auc double, n_pos bigint, n_neg bigint"
    if P == 0 or N == 0:
        return spark.createDataFrame([(None, P, N)], schema)
    cum = running_totals(hist, [F.col("s").desc()], sums={"tp": F.col("pos")}, n_rows=n_rows)
    # Each negative at score s beats nothing, ties with half of the positives
    # at s, and loses to the positives above s.
    area = cum.agg(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("a"))
    return area.select((F.col("a") / F.lit(float(P) * float(N))).alias("auc"),
                       F.lit(P).cast("long").alias("n_pos"), F.lit(N).cast("long").alias("n_neg"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve (ties count half): ``auc, n_pos, n_neg``."""
    hist, k, P, N = _histogram_and_totals(scored, score, label)
    return _auc_from_histogram(hist, P, N, scored.sparkSession, n_rows=k)


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
                   bins: int = 4000, accuracy: int = 100_000) -> DataFrame:
    """Area under the ROC curve from equal-frequency score bins.

    One aggregate pass yields the class totals and ``bins`` approximate
    quantiles of the scores (a mergeable sketch); a second pass bins every
    score with ``Bucketizer`` (binary search) into a histogram of at most
    ``bins`` rows, whatever the input size.  Pairs inside one bin count as
    ties, so the error is at most half the share of positive-negative pairs
    that share a bin.
    """
    spark = scored.sparkSession
    probs = [i / bins for i in range(1, bins)]
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n"),
                     F.percentile_approx(F.col(score).cast("double"), probs, accuracy).alias("q")).first()
    P, N = int(row["p"]), int(row["n"])
    if P == 0 or N == 0:
        return spark.createDataFrame([(None, P, N)], "auc double, n_pos bigint, n_neg bigint")
    cuts = sorted(set(row["q"] or []))
    splits = [float("-inf"), *cuts, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_b").transform(
        scored.select(F.col(score).cast("double").alias("_score"), label))
    hist = (binned.groupBy(F.col("_b").alias("s"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    hist = checkpointed(hist, "roc-bins")
    return _auc_from_histogram(hist, P, N, spark, n_rows=len(splits) - 1)


def purity(assignments: DataFrame, cluster: str = "cluster", klass: str = "class") -> DataFrame:
    """Sum over clusters of the largest class count, over the number of rows:
    ``purity, n_patients, n_clusters``; no row for an empty input."""
    counts = assignments.groupBy(cluster, klass).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(cluster).agg(F.max("n").alias("best"), F.sum("n").alias("size"))
    summary = best.agg(F.sum("best").alias("b"), F.sum("size").alias("n"),
                       F.count(F.lit(1)).alias("k"))
    return (summary.filter(F.col("n") > 0)
            .select((F.col("b") / F.col("n")).cast("double").alias("purity"),
                    F.col("n").cast("long").alias("n_patients"),
                    F.col("k").cast("long").alias("n_clusters")))
