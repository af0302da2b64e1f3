"""Streaming jobs: the final tables equal the batch queries over the whole
input, including after a stop and restart on the same checkpoint."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import clustering
from cohortlab.plans import jobs, mortality
from cohortlab.streaming import kmeans as skm
from oracle_util import rows_equal


def stage(spark, df, order_col, folder, n_files):
    """Write ``df`` into ``n_files`` arrival files in ``order_col`` order and
    return their paths."""
    staging = folder + "_all"
    df.repartitionByRange(n_files, order_col).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder)
    return [os.path.join(staging, f) for f in files]


def arrive(paths, folder):
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def same(a, b):
    ok, msg = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, msg


@pytest.fixture()
def arrivals(spark, odd_dir, tmp_path):
    src = str(tmp_path / "events")
    paths = stage(spark, spark.read.parquet(os.path.join(odd_dir, "patient_events.parquet")),
                  "loaded_at", src, 6)
    return src, paths


def test_dead_centres_come_back(spark, tmp_path):
    """Centres far from all points fade away and are put beside the heaviest."""
    points = spark.createDataFrame([(f"p{i}", [100.0 + i % 10, 100.0 + i % 7]) for i in range(200)], skm.POINTS)
    src, out, ck = (str(tmp_path / name) for name in ("points", "out", "ck"))
    points.repartition(4).write.parquet(src)
    skm.run_streaming_kmeans(spark, src, out, ck, decay=0.5, max_files_per_trigger=1)
    rows = skm.segment_sizes(spark, src, out).collect()
    assert sorted(r["cluster"] for r in rows) == [0, 1, 2] and sum(r["n_patients"] for r in rows) == 200
    assert min(r["weight"] for r in rows) >= 1e-8 * max(r["weight"] for r in rows)
    assert sum(r["n_patients"] > 0 for r in rows) > 1
    split = clustering.split_dying([(0, [1.0], 8.0), (1, [5.0], 0.0), (2, [9.0], 2.0)])
    assert [n for _, _, n in split] == [4.0, 4.0, 2.0] and split[1][1] == pytest.approx([1.0])
    kept = [(0, [1.0], 1.0), (1, [2.0], 1e-8)]
    assert clustering.split_dying(kept) == kept


def test_streaming_kmeans_matches_sequential_updates(spark, tmp_path):
    pts = [(f"p{i}", [float(i % 7), float((i * 3) % 5)]) for i in range(40)]
    df = spark.createDataFrame(pts, skm.POINTS)
    src = str(tmp_path / "points")
    paths = stage(spark, df.withColumn("o", F.col("patient_id")), "o", src, 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    arrive(paths[:1], src)
    skm.run_streaming_kmeans(spark, src, out, ck, decay=0.9)
    arrive(paths[1:], src)
    skm.run_streaming_kmeans(spark, src, out, ck, decay=0.9)
    centres = clustering.random_centres(3, 2)
    for p in paths:
        centres = clustering.update_centres(spark.read.parquet(p), centres, 0.9)
    got = skm._load(spark, skm.VersionedTable(os.path.join(out, "centres")),
                    skm.VersionedTable(os.path.join(out, "centres")).latest(spark))
    for (_, c1, w1), (_, c2, w2) in zip(got, centres):
        assert c1 == pytest.approx(c2) and w1 == pytest.approx(w2)
    assigned = skm.final_assignment(spark, src, out)
    assert assigned.count() == 40


def test_small_updates_within_a_batch(spark, tmp_path):
    """One file of many small groups gives the same centres as a batch for each group."""
    pts = [(f"p{i:03}", [float(i % 7), float((i * 3) % 5)]) for i in range(95)]
    src, out, ck = (str(tmp_path / name) for name in ("points", "out", "ck"))
    spark.createDataFrame(pts[::-1], skm.POINTS).coalesce(1).write.parquet(src)
    for _ in range(2):  # running it again counts nothing twice
        skm.run_streaming_kmeans(spark, src, out, ck, decay=0.9, update_every=10)
    want = clustering.random_centres(3, 2)
    for i in range(0, 95, 10):
        want = clustering.split_dying(clustering.update_centres(spark.createDataFrame(pts[i:i + 10], skm.POINTS), want, 0.9))
    table = skm.VersionedTable(os.path.join(out, "centres"))
    for (_, c1, w1), (_, c2, w2) in zip(skm._load(spark, table, table.latest(spark)), want, strict=True):
        assert c1 == pytest.approx(c2) and w1 == pytest.approx(w2)
    assert skm.VersionedTable(os.path.join(out, "updates")).read_latest(spark).count() == 30
