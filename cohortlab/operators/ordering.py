"""Global order without a single-partition window.

A window with no ``partitionBy`` runs in one task.  For tables that grow with
the data (patients, scores) the helpers here range-partition the rows into
buckets, total each bucket, turn the small table of bucket totals into running
offsets, and finish with a window inside each bucket.  The bucketed frame is
checkpointed to the shared scratch folder first, so the bucket of every row is
fixed even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import checkpointed

DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BROADCAST_OFFSETS = 1_000_000


def _plain_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(df: DataFrame, order_by: list, sums: dict[str, Column] | None = None,
                   partition_by: list[str] | tuple = (), index_col: str | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   n_rows: int | None = None) -> DataFrame:
    """Inclusive running sums (and optionally a 0-based running index) in the
    given order, restarted for each value of ``partition_by``.

    ``order_by`` must be a total order within each partition for the index
    to be deterministic.  ``sums`` maps an output name to a numeric column.
    """
    sums = dict(sums or {})
    order_cols = [_plain_name(c) for c in order_by]
    part = list(partition_by)
    if index_col:
        sums[index_col] = F.lit(1)
    staged = df
    tmp_cols = {}
    for name, expr in sums.items():
        tmp = f"__v_{name}"
        tmp_cols[name] = tmp
        staged = staged.withColumn(tmp, expr)

    if n_rows is None:
        # Materialise the input once so counting it does not evaluate its
        # plan a second time.
        staged = checkpointed(staged)
        n_rows = staged.count()
    n_buckets = max(1, math.ceil(n_rows / max(1, rows_per_bucket)))

    ranged = checkpointed(staged.repartitionByRange(n_buckets, *[F.col(p) for p in part], *order_cols)
                          .withColumn("__bucket", F.spark_partition_id()))
    totals = ranged.groupBy(*part, "__bucket").agg(
        *[F.sum(tmp).alias(f"__t_{name}") for name, tmp in tmp_cols.items()])
    w_off = (Window.partitionBy(*part).orderBy("__bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *part, "__bucket",
        *[F.coalesce(F.sum(f"__t_{name}").over(w_off), F.lit(0)).alias(f"__o_{name}")
          for name in tmp_cols])
    # One row per (partition key, bucket).  It is broadcast once its row
    # count is known to be small, and joined by a shuffle otherwise.
    offsets = checkpointed(offsets, "bucket-offsets")
    small = offsets.count() <= MAX_BROADCAST_OFFSETS
    out = ranged.join(F.broadcast(offsets) if small else offsets, [*part, "__bucket"], "inner")
    w_in = (Window.partitionBy(*part, "__bucket").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, tmp in tmp_cols.items():
        out = out.withColumn(name, F.sum(tmp).over(w_in) + F.col(f"__o_{name}"))
    if index_col:
        out = out.withColumn(index_col, F.col(index_col) - 1)
    drop = ["__bucket", *tmp_cols.values(), *[f"__o_{n}" for n in tmp_cols]]
    return out.drop(*drop)


def dense_index(df: DataFrame, key_cols: list[str], index_col: str,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number the distinct key tuples from 0 in ascending (byte) order, without gaps."""
    keys = df.select(*key_cols).distinct()
    out = running_totals(keys, [F.col(k).asc() for k in key_cols], index_col=index_col,
                         rows_per_bucket=rows_per_bucket)
    return out.withColumn(index_col, F.col(index_col).cast("int"))


def fixed_layout(df: DataFrame, key: str = "patient_id", partitions: int = 32) -> DataFrame:
    """The same rows in the same partitions and order on every cluster.

    Fits that draw random rows for each partition (forests, k-means and mixture
    starts) give the same model for the same rows then.  ``key`` is unique.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)
