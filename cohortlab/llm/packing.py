"""Pack documents into training sequences of a fixed length.

Bin completion: the longest piece that is left opens a sequence, and the
undominated fillings of the room around it are tried, those with the least
waste first.  Pieces of one length are alike, so the search runs over the
counts of each length (as many numbers as a sequence has tokens, however large
the corpus is) and a filling is applied as often as the counts allow.  Spark
numbers the pieces of each length and joins them to their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from heapq import heappop, heappush
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tokens import encoder
from cohortlab.session import checkpointed, ship_package

CAPACITY = 1024
END_ID = 2
# Openings tried in one search.
MOST_NODES = 8_000
# Runs of equal lengths in file parts that may be broadcast, so that token ids stay
# where they are; beyond some 500 parts of every length the ids are shuffled once.
MOST_RUNS = 500_000


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                 capacity: int = CAPACITY, keep_ids: bool = True, remember: int = 400_000) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut documents longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, unless
    ``keep_ids`` is false, ``ids`` (little-endian unsigned 32-bit).  Only the
    first piece of a document is shorter than ``capacity``.  A null or empty
    text is a document that holds the end id alone.  ``remember`` bounds the
    words whose ids a worker keeps: more of them save time, fewer save memory.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        import pyarrow as pa

        tokens = encoder(tokenizer_file, remember)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokens.encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(stops):
                        own = ids[4 * start:4 * stop]
                        for k, v in zip(rows, (doc_id, piece, start, stop - start, zlib.crc32(own), own)):
                            rows[k].append(v)
                        start = stop
                types = (part["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                arrays = {k: pa.array(v, t) for (k, v), t in zip(rows.items(), types)}
                yield pa.RecordBatch.from_pydict(arrays if keep_ids else {k: v for k, v in arrays.items() if k != "ids"})
        pa.default_memory_pool().release_unused()

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


# What a filling takes first of several with equal waste: long pieces, long ones that leave room
# for exactly one more, or pieces of lengths that many have.  None is best for every corpus.
PREFERENCES = (
    lambda n, room, counts: (room == n or counts.get(room - n, 0) > 0, n),
    lambda n, room, counts: n,
    lambda n, room, counts: (counts[n].bit_length(), n),
)


def fillings(room: int, counts: dict[int, int], prefer=PREFERENCES[1]):
    """Undominated fillings of ``room`` as tuples of lengths, least waste first.

    ``counts`` holds how many pieces of each length are left.  Of equal waste those
    with preferred pieces come first.  A filling is dominated, and left out, if a
    longer piece outside it could take the place of one of its pieces.
    """
    rising = sorted(n for n, c in counts.items() if c and n <= room)
    lengths = sorted(rising, key=lambda n: prefer(n, room, counts))
    # Bit t of sums[i] tells whether pieces of the first i lengths can add up to t.
    sums, bits = [1], (1 << (room + 1)) - 1
    for n in lengths:
        can, some, left = sums[-1], 1, min(counts[n], room // n)
        while left:
            some = min(some, left)
            can |= can << (some * n) & bits
            left -= some
            some *= 2
        sums.append(can)

    def extend(upto: int, rest: int, chosen: tuple[int, ...]):
        if not rest:
            yield chosen
            return
        for i in range(upto - 1, -1, -1):
            if not sums[i + 1] >> rest & 1:
                return
            n = lengths[i]
            for some in range(min(counts[n], rest // n), 0, -1):
                if sums[i] >> (rest - some * n) & 1:
                    yield from extend(i, rest - some * n, chosen + (n,) * some)

    for waste in range(room + 1):
        if sums[-1] >> (room - waste) & 1:
            for chosen in extend(len(lengths), room - waste, ()):
                if not waste or not any(counts[n] > chosen.count(n) for p in {0, *chosen} for n in
                                        rising[bisect_right(rising, p):bisect_right(rising, p + waste)]):
                    yield chosen


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Longest piece first, then always the longest one that still fits."""
    left, plan = dict(counts), []
    lengths = sorted(left)
    while lengths:
        chosen, room, upto = [], capacity, len(lengths)
        while (upto := bisect_right(lengths, room, 0, upto)):
            n = lengths[upto - 1]
            take = min(left[n], room // n)
            chosen += [n] * take
            room -= n * take
            upto -= 1
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        plan.append((times, tuple(chosen)))
        for n in chosen:
            left[n] -= times
        lengths = [n for n in lengths if left[n]]
    return plan


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY,
                  most_nodes: int = MOST_NODES) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for ``counts`` (length -> pieces) as ``(times, lengths)`` patterns.

    Best fit gives the first incumbent.  The search then takes the first filling of
    every opening down to the last piece, once for each of the ``PREFERENCES``, and
    comes back to the openings' other fillings, first those with the fewest departures
    from first choices.  A branch is
    left once its waste so far means that it can't use fewer sequences than the
    incumbent.  The search ends when the incumbent meets the bound of total length,
    when no branch is left, or after ``most_nodes`` openings with the best packing found.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    fewest = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    best = _best_fit(counts, capacity)
    most = sum(times for times, _ in best)
    nodes = 0
    # Departures, order, patterns so far, fillings of the next opening that were tried, and the
    # preference.  What is left follows from the patterns, so waiting branches take little memory.
    branches: list = [(0, i, (), 0, prefer) for i, prefer in enumerate(PREFERENCES)]
    while branches and most > fewest and nodes < most_nodes:
        departures, _, plan, tried, prefer = heappop(branches)
        left, used, waste, chain = dict(counts), 0, 0, plan
        while chain:
            chain, (times, group) = chain
            used, waste = used + times, waste + times * (capacity - sum(group))
            for n in group:
                left[n] -= times
        left = {n: c for n, c in left.items() if c}
        while left and waste <= (most - 1) * capacity - total and nodes < most_nodes:
            nodes += 1
            longest = max(left)
            options = fillings(capacity - longest, left | {longest: left[longest] - 1}, prefer)
            pieces = next(islice(options, tried, None), None)
            if pieces is None:
                break
            heappush(branches, (departures + 1, -nodes, plan, tried + 1, prefer))
            group = (longest, *pieces)
            times = min(left[n] // group.count(n) for n in set(group))
            left = {n: c - times * group.count(n) for n, c in left.items()}
            left = {n: c for n, c in left.items() if c}
            plan, used, waste, tried = (plan, (times, group)), used + times, waste + times * (capacity - sum(group)), 0
        if not left and used < most:
            best, most = [], used
            while plan:
                plan, step = plan
                best.append(step)
    return best


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``length, from_rank, to_rank, first_sequence, per_sequence, offset`` of each run of equal pieces."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, group in plan:
        offset = 0
        for n in dict.fromkeys(group):
            per = group.count(n)
            start = taken.get(n, 0)
            rows.append((n, start, start + per * times, sequence, per, offset))
            taken[n] = start + per * times
            offset += per * n
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row is placed once and sequences have no gaps.  Equal rows are
    separate pieces.  Columns named ``sequence_id`` or ``offset`` are replaced.
    An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # The row's place in its file part ranks it within its length; the parts
    # are written once, so the ranks hold if a later task is run again.
    staged = checkpointed(pieces.sortWithinPartitions("length").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    part = F.shiftright("_row", 33)
    runs = checkpointed(staged.groupBy("length", part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")), "piece-runs")
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    small = runs.count() <= MOST_RUNS
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # At most one run per length and pattern: bounded by the capacity, not by the corpus.
    places = spark.createDataFrame(
        _places(complete_bins(counts, capacity)),
        "length long, _from long, _to long, _sequence long, _per long, _offset long")
    by_length = places.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("_from", "_to", "_sequence", "_per", "_offset"))).alias("_runs"))
    rank = F.col("_row") + F.col("_shift")
    ranked = (staged.withColumn("_part", part).join(F.broadcast(runs) if small else runs, ["length", "_part"])
              .withColumn("_rank", rank).join(F.broadcast(by_length), "length"))
    run = F.filter("_runs", lambda r: (r["_from"] <= F.col("_rank")) & (F.col("_rank") < r["_to"]))[0]
    within = F.col("_rank") - F.col("_run._from")
    return (ranked.withColumn("_run", run)
            .select(*pieces.columns,
                    (F.col("_run._sequence") + F.floor(within / F.col("_run._per"))).cast("long").alias("sequence_id"),
                    (F.col("_run._offset") + (within % F.col("_run._per")) * F.col("length")).cast("long").alias("offset")))


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as pieces with token ids and their places in sequences.

    Workers that also ran other steps keep fewer words, to leave them room.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(docs, file, remember=100_000))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, without the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(docs, file, keep_ids=False))
