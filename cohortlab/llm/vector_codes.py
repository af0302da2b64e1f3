"""Compress vectors to one small number for each of their parts.

Each part position has a codebook, improved in rounds: every part goes to its
nearest entry, and entries move to the mean of their parts.  Most parts keep
their entry, and a bound proves it without a look at the others.  When a part is
compared with all entries, it keeps its distance to the second nearest one and a
stamp of that round.  All codebooks since are retained, so a later round knows how
far each entry has really moved since the stamp: the norm of the sum of its
moves, which is less than the sum of their norms when an entry turns back.  Only
parts whose own entry isn't nearer than that bound are compared with all again.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import checkpointed, ship_package

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Squared distances of whole vectors with smaller components fit 64 bits.
LARGEST = 2**24
# Bounds are kept as 32-bit floats; this margin covers their rounding.
MARGIN = 1e-6


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Replace ``embedding`` by ``v``, its components times ``scale``, rounded down.

    Vectors are dropped if they are null or empty, or if a component is null, not
    finite or, once scaled, not below ``LARGEST`` in size.
    """
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) * scale < LARGEST))
    return (vectors.where((F.size("embedding") > 0) & F.coalesce(fits, F.lit(False)))
            .withColumn("v", scaled.cast("array<int>")).drop("embedding"))


def _nearest(x, codebook):
    """Nearest entry of each row of ``x``, ties to the lower one, its squared distance and the distance of the second nearest."""
    squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ codebook.T) + (codebook * codebook).sum(axis=1)
    code = squares.argmin(axis=1)
    rows = np.arange(len(x))
    nearest = squares[rows, code]
    squares[rows, code] = np.iinfo("i8").max
    return code, nearest, np.sqrt(squares.min(axis=1).astype("f8"))


def assign_parts(x, history, state=None):
    """Nearest entries of all parts in the newest codebooks of ``history``.

    ``x`` has the axes row, part and component, each codebook the axes part, entry
    and component.  ``state`` is what an earlier round returned for the same
    rows: ``code, second, stamp`` by row and part.  Returns the new state, the
    squared distances, and how many parts were compared with all entries.
    """
    now = len(history) - 1
    n, parts, _ = x.shape
    newest, each = history[now], np.arange(parts)
    if state is None:
        code, second, stamp = np.zeros((n, parts), "i4"), np.zeros((n, parts), "f4"), np.zeros((n, parts), "i4")
        squares, open_parts = np.zeros((n, parts), "i8"), np.ones((n, parts), bool)
    else:
        code, second, stamp = (np.array(s) for s in state)
        squares = ((x - newest[each, code]) ** 2).sum(axis=2)
        # Net way of every entry since each earlier round; a part's own entry doesn't count.
        ways = np.stack([np.sqrt(((newest - old) ** 2).sum(axis=2).astype("f8")) for old in history])
        farthest = ways.argmax(axis=2)
        most = ways.max(axis=2)
        np.put_along_axis(ways, farthest[..., None], 0, axis=2)
        others = np.where(farthest[stamp, each] == code, ways.max(axis=2)[stamp, each], most[stamp, each])
        open_parts = np.sqrt(squares.astype("f8")) * (1 + MARGIN) >= second * (1 - MARGIN) - others * (1 + MARGIN)
    for p in range(parts):
        rows = np.flatnonzero(open_parts[:, p])
        if len(rows):
            code[rows, p], squares[rows, p], second[rows, p] = _nearest(x[rows, p], newest[p])
            stamp[rows, p] = now
    return (code, second, stamp), squares, int(open_parts.sum())


def _matrix(column, kind, *shape):
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), *shape)


def _assign(rows: DataFrame, history: list) -> DataFrame:
    """``rows`` with ``code, second, stamp, error`` for the newest codebooks."""
    parts, _, width = history[0].shape
    first = "code" not in rows.columns
    kept = [c for c in rows.columns if c not in ("code", "second", "stamp", "error")]

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            state = None if first else [_matrix(batch[k], t, parts) for k, t in (("code", "i4"), ("second", "f4"), ("stamp", "i4"))]
            state, squares, _ = assign_parts(_matrix(batch["v"], "i8", parts, width), history, state)
            starts = pa.array(np.arange(0, (batch.num_rows + 1) * parts, parts), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(s.ravel())) for s in state]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *lists, pa.array(squares.sum(axis=1))], [*kept, "code", "second", "stamp", "error"])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(run, f"{fields}, code array<int>, second array<float>, stamp array<int>, error long")


def _moved(rows: DataFrame, codebooks):
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add(batches):
        import pyarrow as pa

        sums, counts = np.zeros((parts * entries, width), "i8"), np.zeros(parts * entries, "i8")
        for batch in batches:
            at = (_matrix(batch["code"], "i8", parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, at, _matrix(batch["v"], "i8", parts, width).reshape(-1, width))
            counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *(pa.array(sums[used, k]) for k in range(width))],
                                         ["entry", "n", *(f"s{k}" for k in range(width))])

    names = ["n", *(f"s{k}" for k in range(width))]
    totals = (rows.select("v", "code").mapInArrow(add, ", ".join(f"{c} long" for c in ["entry", *names]))
              .groupBy("entry").agg(*[F.sum(c).alias(c) for c in names]))
    moved = codebooks.reshape(-1, width).copy()
    for entry, n, *sums in totals.collect():  # one row for each entry
        moved[entry] = [s // n for s in sums]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
    """Codes for all rows of ``vec_id, v, ...`` and the codebooks behind them.

    Codebooks start as the parts of the ``entries`` smallest ids (null last, equal
    ids by their vectors), or of all rows if there are fewer.  Returns the rows with
    ``code`` (an entry for each part) and ``error`` (squared distance), and an
    array with the axes part, entry and component.  Vectors of another length than
    the first one have no code and are left out; one that ``parts`` doesn't divide is
    an error.  Of an empty table the codebooks are None.
    """
    ship_package(vectors.sparkSession)
    start = [r["v"] for r in vectors.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    if not start:
        return vectors.withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), None
    dims = len(start[0])
    if dims % parts:
        raise ValueError(f"{parts} parts don't divide {dims} components")
    first = np.array([v for v in start if len(v) == dims], "i8").reshape(-1, parts, dims // parts)
    history = [first.transpose(1, 0, 2).copy()]
    rows = vectors.where(F.size("v") == dims)
    for _ in range(rounds):
        rows = checkpointed(_assign(rows, history), "vector-codes")
        history.append(_moved(rows, history[-1]))
    rows = checkpointed(_assign(rows, history), "vector-codes")
    return rows.drop("second", "stamp"), history[-1]


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings as hex text, with the errors of rows and of labels."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(whole_components(vectors))
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()).alias("codebooks_sha256"))
