"""Exact nearest vectors by inner product, found dimension block by block.

Vectors are packed into chunks that hold one dimension after the other.  For a
query the products are added up a block of dimensions at a time; after each
block the candidates whose sum plus the most that the remaining dimensions can
add stays below the tenth best score are dropped, and the rest move together.
Chunks are dealt out to groups; Spark sends every block of queries once to each
group, and merges the best of each pair of block and chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import checkpointed, ship_package

BEST = 10
CHUNK_ROWS, QUERY_ROWS = 4_096, 256
DIM_BLOCK = 16
GROUP_CHUNKS = 8  # chunks that one copy of the queries serves
SCALE = 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: components times ``SCALE``, rounded down, of vectors without null or non-finite components."""
    x = F.col("embedding")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(x.isNotNull() & F.col("vec_id").isNotNull()).where(~F.coalesce(bad, F.lit(True)))
            .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("v")))


def _pack(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Chunks of up to ``size`` vectors of one length: ``dims, ids, rows, values`` with values dimension by dimension."""
    def pack(batches):
        import numpy as np
        import pyarrow as pa

        held: dict[int, tuple[list, list, list]] = {}

        def chunk(dims):
            ids, own, values = held.pop(dims)
            block = np.array(values, "<i8").reshape(len(ids), dims).T
            return pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32()), "ids": pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                                               "rows": pa.array([np.array(own, "<i8").tobytes()], pa.binary()), "values": pa.array([block.tobytes()], pa.binary())})

        for batch in batches:
            for vec_id, row, v in zip(*(batch[c].to_pylist() for c in ("vec_id", "row", "v"))):
                ids, own, values = held.setdefault(len(v), ([], [], []))
                ids.append(vec_id)
                own.append(row)
                values.append(v)
                if len(ids) == size:
                    yield chunk(len(v))
        for dims in list(held):
            yield chunk(dims)

    packed = rows.select(F.col("vec_id").cast("long"), F.col("row").cast("long"), "v").mapInArrow(pack, "dims int, ids binary, rows binary, values binary")
    return checkpointed(packed, name)


def search_chunk(query, others, ids, values, remaining, best: int):
    """The ``best`` (score, id) of a chunk for one query, ties to the smaller id.

    ``others`` are the places in the chunk that don't hold the query's own row.
    ``values`` has a row for each dimension and ``remaining[b]`` each
    candidate's length over the dimensions from block ``b`` on.
    """
    import numpy as np

    alive, dims = others, len(query)
    scores = np.zeros(len(alive), values.dtype)
    for b, start in enumerate(range(0, dims, DIM_BLOCK)):
        stop = min(start + DIM_BLOCK, dims)
        scores = scores + query[start:stop] @ values[start:stop, alive]
        if stop < dims and len(alive) > best:
            # Cauchy-Schwarz bounds what the other dimensions can add or take.
            rest = np.sqrt(float((query[stop:].astype("f8") ** 2).sum())) * remaining[b + 1][alive] * (1 + 1e-9) + 1
            sure = np.partition(scores - rest, len(alive) - best)[len(alive) - best]
            keep = scores + rest >= sure
            alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:best]
    return [(int(scores[i]), int(ids[alive[i]])) for i in order]


def _search(batches, best: int):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for row in range(batch.num_rows):
            dims, q_values, values = (batch[k][row].as_py() for k in ("dims", "q_values", "values"))
            q_ids, q_rows, ids, rows = (np.frombuffer(batch[k][row].as_py(), "<i8") for k in ("q_ids", "q_rows", "ids", "rows"))
            values, queries = np.frombuffer(values, "<i8").reshape(dims, -1), np.frombuffer(q_values, "<i8").reshape(dims, -1)
            # Doubles hold the sums exactly unless components are huge.
            top = float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1)
            if top < 2**52:
                values, queries = values.astype("f8"), queries.astype("f8")
            squares = values.astype("f8") ** 2
            remaining = [np.sqrt(squares[s:].sum(axis=0)) for s in range(0, max(dims, 1), DIM_BLOCK)]
            found = [(int(own), int(q), i, s) for k, (own, q) in enumerate(zip(q_rows, q_ids))
                     for s, i in search_chunk(np.ascontiguousarray(queries[:, k]), np.flatnonzero(rows != own), ids, values, remaining, best)]
            yield pa.RecordBatch.from_pydict({k: pa.array([f[i] for f in found], pa.int64()) for i, k in enumerate(("query_row", "query_id", "vec_id", "score"))})


def nearest_vectors(queries: DataFrame, vectors: DataFrame, best: int = BEST, row_key: str = "vec_id") -> DataFrame:
    """The ``best`` highest inner products of each query over all other vectors.

    Both inputs hold ``vec_id, v`` with whole components.  Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id, and a query with fewer
    candidates has fewer rows.  Vectors are compared with those of their own
    length only.  ``row_key`` names the whole-number column that tells a query's own
    row among the vectors; where ids repeat, choose another one than ``vec_id``.
    """
    ship_package(vectors.sparkSession)
    asked = _pack(queries.withColumn("row", F.col(row_key)), QUERY_ROWS, "query-blocks")
    chunks = _pack(vectors.withColumn("row", F.col(row_key)), CHUNK_ROWS, "vector-chunks")
    # Pairs of blocks, not of rows.  The groups spread them over as many tasks as there are groups.
    groups = 1 + chunks.count() // GROUP_CHUNKS
    sent = asked.select("dims", *[F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "values")],
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt = chunks.withColumn("group", F.pmod(F.xxhash64("ids", "rows"), F.lit(groups)).cast("int"))
    found = dealt.join(sent, ["dims", "group"]).mapInArrow(lambda batches: _search(batches, best),
                                                           "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, by scaled inner product."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    vectors = checkpointed(vectors.withColumn("row_id", F.monotonically_increasing_id()), "whole-vectors")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, row_key="row_id")
