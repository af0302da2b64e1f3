"""Split a dataset into shards of nearly equal bytes by a histogram sort.

Rows are ordered by the hash of their group, here their text, so that equal
texts are neighbours.  Each round counts the exact bytes below some candidate
boundaries for every shard and puts the next candidates into the gap that holds
the shard's ideal boundary.  Gaps are cut down to the keys that occur in them, so
a few rounds are enough.  Rows move to their shards once, when all boundaries
are final.

A group stays in one shard if a boundary beside it is close enough to the ideal
one.  Otherwise, as with a text that a third of all rows repeat, the boundary
goes through the group, whose rows are ordered by their own hashes.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import checkpointed, ship_package

SHARDS = 40
ROW_BYTES = 16
# Candidate boundaries for each shard in a round.
PROBES = 64
# How far a boundary may lie from its ideal place, as a share of a shard.
TOLERANCE = 0.002
CELL_ROWS = 250_000


class Gap(NamedTuple):
    """Neighbouring keys: the least and greatest that occur, their rows, and the bytes below them and up to their end."""
    low: int
    high: int
    rows: int
    before: int
    upto: int


def _histogram(rows: DataFrame, probes: list[int]) -> list[Gap]:
    """The gaps between the sorted ``probes`` that hold rows, from exact counts over all rows."""
    def place(batches):
        import numpy as np
        import pyarrow as pa

        bounds = np.array(probes, "i8")
        for batch in batches:
            cells = np.searchsorted(bounds, batch["key"].to_numpy(zero_copy_only=False), side="right")
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), batch["key"], batch["size"]], ["cell", "key", "size"])

    cells = rows.select("key", "size").mapInArrow(place, "cell int, key long, size long")
    gaps, before = [], 0
    for c in sorted(cells.groupBy("cell").agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size")).collect()):
        gaps.append(Gap(*c[1:4], before, before + c[4]))
        before += c[4]
    return gaps


def find_boundaries(rows: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, Gap | None]]:
    """For each of the rising ``targets`` (bytes) a key with about so many bytes below it.

    ``rows`` holds ``key, size`` with keys of at most 63 bits.  A boundary is
    within ``tolerance`` of its target, or beside a single row.  If neither can be,
    because one key holds too much, that key comes back with its ``Gap``.  The driver
    holds ``PROBES`` numbers for each target, however large the table is.
    """
    found: dict[int, tuple[int, Gap | None]] = {}
    probes: list[int] = []
    while len(found) < len(targets):
        gaps = _histogram(rows, probes)
        marks: set[int] = set()
        at = 0
        for i, target in enumerate(targets):
            while gaps[at].upto < target and at < len(gaps) - 1:
                at += 1
            if i in found:
                continue
            gap = gaps[at]
            off, key = min((abs(gap.before - target), gap.low), (abs(gap.upto - target), gap.high + 1))
            if off <= tolerance or gap.rows == 1:
                found[i] = (key, None)
            elif gap.low == gap.high:
                found[i] = (gap.low, gap)
            else:
                marks |= {gap.low, gap.high + 1, *(gap.low + (gap.high - gap.low) * k // PROBES + 1 for k in range(PROBES))}
        probes = sorted(marks)
    return [found[i] for i in range(len(targets))]


def split_evenly(rows: DataFrame, size: Column, group: Column, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to all rows.

    ``size`` is a row's bytes, at least 1; rows with equal ``group`` stay together
    where the sizes allow it.  Other columns are kept, apart from ones named
    ``shard`` or ``slot``.  Equal rows are separate rows.  With fewer rows than
    shards some shards are empty; an empty table gives an empty one.  Written with
    ``partitionBy("shard")``, the result is a folder of files for each shard.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    # Rows are numbered before they are hashed and written once, so that a task that runs again finds the same order.
    staged = checkpointed(rows.select(F.struct(*rows.columns).alias("row"), size.cast("long").alias("size"), F.shiftright(F.xxhash64(group), 1).alias("key"),
                                      F.monotonically_increasing_id().alias("number")), "shard-rows")
    staged = staged.withColumn("own", F.shiftrightunsigned(F.xxhash64("number"), 8))
    total, count = staged.agg(F.sum("size"), F.count("*")).first()
    targets = [(total or 0) * i / shards for i in range(1, shards)] if count else []
    found = find_boundaries(staged, targets, tolerance * (total or 0) / shards)

    # Groups that a boundary has to cross are laid one after the other, each ordered by its rows' own hashes.
    crossed = {gap.low: gap for _, gap in found if gap}
    starts, sizes = {}, 0
    for n, (key, gap) in enumerate(sorted(crossed.items())):
        starts[key] = (n, sizes - gap.before)
        sizes += gap.upto - gap.before
    bounds = [(key, 0) for key, gap in found]
    if crossed:
        numbers = F.create_map(*[F.lit(v) for key, (n, _) in starts.items() for v in (key, n)])
        width = len(crossed).bit_length()
        inner = staged.where(F.col("key").isin(list(crossed))).select(
            "size", (F.shiftleft(numbers[F.col("key")].cast("long"), 56 - width) + F.shiftrightunsigned("own", width)).alias("key"))
        inner = checkpointed(inner, "shard-crossed")
        places = [i for i, (_, gap) in enumerate(found) if gap]
        cuts = find_boundaries(inner, [targets[i] + starts[found[i][0]][1] for i in places], tolerance * total / shards)
        for i, (cut, _) in zip(places, cuts):
            key = found[i][0]
            bounds[i] = (key, (cut - (starts[key][0] << (56 - width))) << width)

    passed = F.array(*[F.struct(F.lit(k).cast("long").alias("key"), F.lit(o).cast("long").alias("own")) for k, o in bounds])
    shard = F.size(F.filter(passed, lambda b: b <= F.struct("key", "own"))) if bounds else F.lit(0)
    # A shard is numbered in cells, so that no task has to hold a whole one.
    cells = ceil((count or 1) / shards / CELL_ROWS)
    placed = staged.withColumn("shard", shard).withColumn("cell", F.col("own") % cells)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "cell").orderBy("key", "own", "number")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["shard", "cell"])
            .select("row.*", "shard", (F.col("first") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal text bytes; equal texts lie together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"))
    shards = split_evenly(rows, F.col("size"), F.col("text_hash"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
