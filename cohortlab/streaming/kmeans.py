"""Streaming k-means over arriving projected patient vectors.

The k centres and their weights are the whole state.  Batch ``n`` starts from
the centres committed by the latest earlier batch (or from seeded random
centres of weight 0.5), applies one update (see
:func:`cohortlab.operators.clustering.update_centres`), brings back a centre
that has died out and commits the new centres under its own batch id, so a
replayed batch is never counted twice.

Small updates need no batches of their own: with ``update_every`` a batch's
patients update the centres in groups of that many, in order of patient_id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clustering
from cohortlab.session import join_path, ship_package
from cohortlab.streaming.events import _run, read_stream
from cohortlab.streaming.tables import VersionedTable

POINTS = "patient_id string, point array<double>"


def _load(spark, tbl, batch_id):
    rows = tbl.read(spark, batch_id).orderBy("cid").collect()
    return [(r["cid"], list(r["centre"]), r["weight"]) for r in rows]


def _in_turn(batch: DataFrame, centres, every: int, decay: float, unit: str) -> DataFrame:
    """``update, cid, centre, weight``: all centres after each group of the batch's patients."""
    ship_package(batch.sparkSession)

    def run(parts):
        points = np.array([list(p) for part in parts for p in part["point"]], dtype=np.float64)
        rows = [(update, *centre) for update, after in enumerate(clustering.updates_in_turn(points, centres, every, decay, unit)) for centre in after]
        yield pd.DataFrame(rows, columns=["update", "cid", "centre", "weight"])

    return (batch.select("patient_id", "point").coalesce(1).sortWithinPartitions("patient_id")
            .mapInPandas(run, "update int, cid int, centre array<double>, weight double"))


def run_streaming_kmeans(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                         k: int = clustering.K, decay: float = 1.0, unit: str = "points",
                         seed: int = clustering.SEED, max_files_per_trigger: int | None = None,
                         available_now: bool = True, update_every: int | None = None):
    """Keep ``k`` centres current in the table ``centres``.

    With ``update_every`` one task goes through each batch, so ``max_files_per_trigger``
    should bound it; the table ``updates`` keeps the centres after every group.
    """
    state = VersionedTable(join_path(output_dir, "centres"))
    updates = VersionedTable(join_path(output_dir, "updates"))

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = state.latest(spark, before=batch_id)
        first = batch.select("point").first()
        if prev is not None:
            centres = _load(spark, state, prev)
        elif first is not None:
            centres = clustering.random_centres(k, len(first["point"]), seed)
        else:
            return
        if first is not None and update_every:
            updates.write(_in_turn(batch, centres, update_every, decay, unit), batch_id)
            done = updates.read(spark, batch_id)
            state.write(done.where(F.col("update") == done.agg(F.max("update")).first()[0]).drop("update"), batch_id)
            return
        if first is not None:
            centres = clustering.split_dying(clustering.update_centres(batch, centres, decay, unit))
        state.write(spark.createDataFrame(centres, "cid int, centre array<double>, weight double"), batch_id)

    points = read_stream(spark, source_dir, POINTS, max_files_per_trigger)
    return _run(points, each, checkpoint_dir, "append", available_now)


def final_assignment(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Each point of the source folder assigned to its nearest final centre."""
    state = VersionedTable(join_path(output_dir, "centres"))
    centres = _load(spark, state, state.latest(spark))
    points = spark.read.schema(POINTS).parquet(source_dir)
    return clustering.assign_points(points, centres).select("patient_id", F.col("cluster").cast("int"))


def segment_sizes(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """``cluster, weight, n_patients`` of every final centre: its faded weight, and how
    many of all points are nearest to it."""
    state = VersionedTable(join_path(output_dir, "centres"))
    sizes = final_assignment(spark, source_dir, output_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_patients"))
    centres = state.read(spark, state.latest(spark)).select(F.col("cid").cast("int").alias("cluster"), "weight")
    return centres.join(sizes, "cluster", "left").select("cluster", "weight", F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients"))
