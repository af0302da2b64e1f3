"""Near-copies of documents by fast similarity sketching.

A document is the set of its word shingles.  Its sketch is filled in rounds:
each round throws every shingle into a hashed bin and a bin keeps the smallest
value of the first round that reached it; after as many rounds as there are
bins, each round fills one bin for certain.  So every bin is full, and the share
of equal bins is concentrated around the similarity of two sets as if the bins
were drawn independently.  Bands of bins make buckets that hold similar sets.

Equal sets are joined first.  Members of a bucket are then compared with the
bucket's documents that they share most bands with, which connects most of a
group of copies.  Where a bucket still holds several components, its documents
meet their most similar neighbour in another one, and where that leaves several,
all pairs across components are compared: by their sketches first, then by the
sets of the documents that may still be linked.  Buckets are compared in pairs
of blocks, so that no task holds a large one.  Only links leave a comparison,
never all its pairs, and each holds for the full texts.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import checkpointed, ship_package

WORDS, SIMILARITY = 5, 0.8
BINS = 256
MISSED = 1e-5  # most of the pairs at the similarity that may share no band
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 2_000_000  # of a bucket, about so many are compared at once
_UPPER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_TEXT_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_TABLES: dict = {}


def band_rows(similarity: float, bins: int = BINS, missed: float = MISSED) -> int:
    """Most bins in a band for which pairs at ``similarity`` still share one of the bands."""
    return max([r for r in range(1, 17) if (1 - similarity**r) ** (bins // r) <= missed], default=1)


def least_equal_bins(similarity: float, bins: int = BINS, missed: float = MISSED / 10) -> int:
    """Most equal bins that all but ``missed`` of the pairs at ``similarity`` reach."""
    below, k = (1 - similarity) ** bins, 0
    while below <= missed and k < bins:
        k += 1
        below += comb(bins, k) * similarity**k * (1 - similarity) ** (bins - k)
    return k


def _mix(x):
    """Scramble unsigned 64-bit numbers, one to one."""
    import numpy as np

    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes):
    """64-bit hashes of the words between white space, from running sums over the text."""
    import numpy as np

    if not _TABLES:
        n = np.arange(_TEXT_BLOCK + 1, dtype="u8")
        powers = np.ones(len(n), "u8")
        powers[1:] = _BASE
        inverse = np.ones(len(n), "u8")
        inverse[1:] = pow(_BASE, -1, 1 << 64)
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        _TABLES.update(power=np.multiply.accumulate(powers), inverse=np.multiply.accumulate(inverse),
                       letter=_mix(np.arange(1, 257, dtype="u8")), space=space)
    found, at = [], 0
    begun, letters = 0, 0  # sum and length of a word that a block didn't finish
    while at < len(data):
        part = data[at:at + _TEXT_BLOCK]
        if at + len(part) < len(data):
            # Stop at the last white space; a word longer than the block goes on in the next one.
            stop = max(part.rfind(c) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) + 1
            part = part[:stop] if stop else part
        else:
            stop = len(part)
        at += len(part)
        codes = np.frombuffer(part, "u1")
        gap = np.ones(len(codes) + 2, bool)
        gap[1:-1] = _TABLES["space"][codes]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, "u8")
        np.cumsum(_TABLES["letter"][codes] * _TABLES["power"][:len(codes)], out=sums[1:])
        own, length = (sums[end] - sums[start]) * _TABLES["inverse"][start], (end - start).astype("u8")
        if letters:
            if not len(start) or start[0]:
                own, length = np.append(np.zeros(1, "u8"), own), np.append(np.zeros(1, "u8"), length)
            own[0] = (begun + int(own[0]) * pow(_BASE, letters, 1 << 64)) % (1 << 64)
            length[0] += np.uint64(letters)
            begun, letters = 0, 0
        if not stop:
            begun, letters = int(own[0]), int(length[0])
            continue
        found.append(_mix(own + length))
    return np.concatenate(found) if found else np.zeros(0, "u8")


def shingle_set(text: bytes | None, words: int):
    """Sorted 64-bit hashes of the distinct ``words``-word shingles; fewer words are one shingle, none are none."""
    import numpy as np

    hashes = _word_hashes(text.translate(_UPPER)) if text else np.zeros(0, "u8")
    n = min(words, len(hashes))
    if not n:
        return hashes
    count = len(hashes) - n + 1
    out = hashes[:count]
    for i in range(1, n):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
    return np.unique(out)


def sketch(shingles, bins: int = BINS):
    """The filled bins of a set that isn't empty."""
    import numpy as np

    full = np.full(bins, np.iinfo("u8").max, "u8")
    n, i = len(shingles), 0
    low = np.uint64(0xFFFFFFFF)
    while i < 2 * bins:
        # Values of later rounds are larger, so rounds may be thrown together.
        rounds = np.arange(i, min(2 * bins, i + max(1, 2048 // n)), dtype="u8")
        thrown = _mix(shingles[None, :] + _mix(rounds + np.uint64(1))[:, None])
        where = np.where(rounds[:, None] < bins, (thrown >> np.uint64(32)) % np.uint64(bins), rounds[:, None] % np.uint64(bins))
        np.minimum.at(full, where.ravel().astype("i8"), ((rounds[:, None] << np.uint64(32)) | (thrown & low)).ravel())
        i += len(rounds)
        if full.max() < np.iinfo("u8").max:
            break
    return full


def describe(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands, marks``: a set's size, its digest, band keys and one byte of each bin."""
    ship_package(docs.sparkSession)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            out: list = []
            for text in batch["text"]:
                own = shingle_set(text.as_py(), words)
                if not len(own):
                    out.append((0, 0, 0, [], None))
                    continue
                bins = sketch(own)
                keys = bins[:len(bins) // rows * rows].reshape(-1, rows)
                band = np.arange(len(keys), dtype="u8")
                for column in keys.T:
                    band = _mix(band * np.uint64(0x9E3779B97F4A7C15) + column)
                spread = _mix(own)
                out.append((len(own), int(spread.sum(dtype="u8").astype("i8")), int(np.bitwise_xor.reduce(_mix(spread)).astype("i8")),
                            band.view("i8"), (_mix(bins) & np.uint64(255)).astype("u1").tobytes()))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(list(c), t) for c, t in zip(columns, types)]],
                                             names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, marks binary")


def alike(first, second, similarity: float) -> bool:
    """Whether the shared part of two shingle sets is at least ``similarity`` of the union."""
    import numpy as np

    both = len(np.intersect1d(first, second, assume_unique=True))
    return both > 0 and 1_000_000 * both >= round(similarity * 1_000_000) * (len(first) + len(second) - both)


def confirm(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose full shingle sets reach ``similarity``."""
    def run(batches):
        import pyarrow as pa

        last, first = None, None
        for batch in batches:
            keep = []
            for a, own, other in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                if a != last:
                    last, first = a, shingle_set(own.as_py(), words)
                keep.append(alike(first, shingle_set(other.as_py(), words), similarity))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        pa.default_memory_pool().release_unused()

    joined = (pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
              .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``doc_id, component`` of every document in ``edges`` of ``a, b``; a component is named by its smallest id.

    Neighbours are handed to the smallest neighbour, first from the larger
    side, then from the smaller, until nothing changes.  No step gathers a
    node's neighbours in one place.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        large = checkpointed(large.unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = checkpointed(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    named = edges.groupBy("u").agg(F.min("v").alias("component"))
    return named.select(F.col("u").alias("doc_id"), "component").unionByName(
        named.select(F.col("component").alias("doc_id"), "component").distinct())


def _block_pairs(rest: DataFrame) -> DataFrame:
    """``rest`` dealt to comparisons ``key, block, asked``, whose size doesn't grow with the bucket.

    Documents outside the largest component of their bucket (``stray``) look for
    links, so a block of them (``asking``) meets each block of the whole bucket.
    """
    stray = F.col("component") != F.col("largest")
    size = F.struct("n", "component")
    sizes = (rest.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).groupBy("key")
             .agg(F.max_by("component", size).alias("largest"), F.sum("n").alias("n"), F.sum("s").alias("s"),
                  F.max("n").alias("most"), F.max_by("s", size).alias("most_s")))

    def blocks(n, s):
        return F.greatest(F.ceil(n / BLOCK_ROWS), F.ceil(s / BLOCK_SHINGLES), F.lit(1))

    sizes = sizes.select("key", "largest", blocks(F.col("n"), F.col("s")).alias("blocks"),
                         blocks(F.col("n") - F.col("most"), F.col("s") - F.col("most_s")).alias("askers"))

    def place(block, asked, asking):
        return F.struct(block.cast("long").alias("block"), asked.cast("long").alias("asked"), F.lit(asking).alias("asking"))

    draw = F.xxhash64("doc_id")
    met = F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda q: place(F.pmod(draw, "blocks"), q, False))
    asks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda p: place(p, F.pmod(draw, "askers"), True))
    return (rest.join(sizes, "key").select(*rest.columns, stray.alias("stray"), F.explode(F.when(stray, F.concat(met, asks)).otherwise(met)).alias("at"))
            .select(*rest.columns, "stray", "at.*"))


class _Comparison:
    """The rows of a block pair: ``asking`` ones look for documents of other components among the ``met``."""

    def __init__(self, group, least_equal: int):
        import numpy as np

        self.ids, self.parts = group["doc_id"].to_numpy(), group["component"].to_numpy()
        self.marks = np.frombuffer(b"".join(group["marks"].to_pylist()), "u1").reshape(len(self.ids), -1)
        asking = group["asking"].to_numpy()
        self.asking, self.met, self.least_equal = np.flatnonzero(asking), np.flatnonzero(~asking), least_equal
        self.met_marks, self.met_parts = self.marks[self.met], self.parts[self.met]

    def equal(self, i: int):
        """Equal marks of row ``i`` and each met row, 0 where they are too few or the component is the same."""
        import numpy as np

        equal = np.count_nonzero(self.met_marks == self.marks[i], axis=1)
        equal[(self.met_parts == self.parts[i]) | (equal < self.least_equal)] = 0
        return equal


class _FirstMeetings(_Comparison):
    """A comparison where each pair of documents counts once, in the first band that it shares."""

    def __init__(self, group, least_equal: int):
        import numpy as np

        super().__init__(group, least_equal)
        self.bands = np.array(group["bands"].to_pylist(), "i8").reshape(len(self.ids), -1)[:, :group["band"][0].as_py()]
        self.met_bands, self.met_stray = self.bands[self.met], group["stray"].to_numpy()[self.met]

    def near(self, i: int):
        """Met rows that may be linked to row ``i``, the most similar first."""
        import numpy as np

        equal = self.equal(i)
        equal[self.met_stray & (self.met_parts > self.parts[i])] = 0  # these ask themselves
        at = np.flatnonzero(equal)
        at = at[~(self.met_bands[at] == self.bands[i]).any(axis=1)]
        return self.met[at[np.argsort(-equal[at], kind="stable")]]


def _nearest_elsewhere(group, least_equal: int):
    """For each asking document, the most similar met one of another component."""
    import pyarrow as pa

    rows, found = _Comparison(group, least_equal), []
    for i in rows.asking if len(rows.met) else ():
        equal = rows.equal(i)
        if equal.max():
            found.append((group["key"][0].as_py(), rows.ids[i], rows.ids[rows.met[equal.argmax()]], equal.max()))
    columns = list(zip(*found)) or [()] * 4
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("key", "doc_id", "near", "equal"), columns)})


def _possible(group, least_equal: int):
    """The rows that may have a link, by their marks."""
    import numpy as np

    rows, wanted = _FirstMeetings(group, least_equal), np.zeros(len(group), bool)
    for i in rows.asking:
        near = rows.near(i)
        wanted[near] = True
        wanted[i] = len(near) > 0
    return group.take(np.flatnonzero(wanted))


def _links_elsewhere(group, least_equal: int, similarity: float):
    """Links that join the components as all links between them would."""
    import numpy as np
    import pyarrow as pa

    rows, found, joined = _FirstMeetings(group, least_equal), [], {}
    sets = [np.frombuffer(x.as_buffer(), "u8") for x in group["shingles"]]

    def name(part):
        while part in joined:
            part = joined[part]
        return part

    for i in rows.asking:
        for j in rows.near(i):
            own, other = name(rows.parts[i]), name(rows.parts[j])
            if own != other and alike(sets[i], sets[j], similarity):
                joined[max(own, other)] = min(own, other)
                found.append(sorted((rows.ids[i], rows.ids[j])))
    columns = list(zip(*found)) or [()] * 2
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip("ab", columns)})


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` with the shingle set of each text."""
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _open_buckets(entries: DataFrame, parts: DataFrame) -> DataFrame:
    """Entries, with their component, of the buckets that hold several components."""
    placed = checkpointed(entries.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "placed")
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(several.select("key"), "key")


def near_copy_groups(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Two documents are linked when the shared part of their shingle sets is at
    least ``similarity`` of the union; ``component_id`` is the smallest id
    that links lead to.  ``kept`` marks that one document of each component.
    Case of A-Z doesn't matter.  Null, empty and blank texts are linked with
    nothing, and so are rows without a ``doc_id``, whose ``component_id`` is null.
    Rows that repeat a ``doc_id`` are kept or not together.
    """
    rows = band_rows(similarity)
    found = checkpointed(describe(docs, words, rows), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    # Equal sets first: the smallest id stands for all of them.
    classes = checkpointed(found.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(
        F.min_by(F.struct("bands", "marks"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
        .select(*digest, "doc_id", "s.bands", "s.marks"), "set-classes")
    entries = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head < tail")
    entries = checkpointed(entries.join(shared.select("key", "head"), "key"), "buckets")
    texts = checkpointed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
                         .join(entries.select("doc_id").distinct(), "doc_id"), "bucket-texts")

    def linked(pairs):
        return checkpointed(confirm(checkpointed(pairs, "pairs"), texts, words, similarity), "links")

    # Each document meets the heads that it shares most bands with.
    met = entries.where("head < doc_id").groupBy("doc_id", "head").count()
    best = met.groupBy("doc_id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("near"), F.min("head").alias("first"))
    links = linked(best.select(F.explode(F.array_distinct(F.array("near", "first"))).alias("a"), F.col("doc_id").alias("b")))
    entries = entries.drop("head")
    least_equal = least_equal_bins(similarity)
    rest = _open_buckets(entries, components(links)).join(classes.select("doc_id", "n_shingles", "marks"), "doc_id")
    nearest = _block_pairs(checkpointed(rest, "open-buckets")).groupBy("key", "block", "asked").applyInArrow(
        lambda group: _nearest_elsewhere(group, least_equal), "key long, doc_id long, near long, equal long")
    nearest = nearest.groupBy("key", "doc_id").agg(F.max_by("near", F.struct("equal", -F.col("near"))).alias("near"))
    links = links.unionByName(linked(nearest.select(F.least("doc_id", "near").alias("a"), F.greatest("doc_id", "near").alias("b")).distinct()))

    rest = _open_buckets(entries, components(links)).join(classes.select("doc_id", "n_shingles", "marks", "bands"), "doc_id")
    rest = _block_pairs(checkpointed(rest, "open-buckets"))
    rest = checkpointed(rest.groupBy("key", "block", "asked").applyInArrow(lambda group: _possible(group, least_equal), rest.schema), "possible")
    sets = _sets(texts.join(rest.select("doc_id").distinct(), "doc_id"), words)
    links = links.unionByName(checkpointed(rest.join(sets, "doc_id").groupBy("key", "block", "asked").applyInArrow(
        lambda group: _links_elsewhere(group, least_equal, similarity), "a long, b long"), "links"))
    parts = components(links)

    named = classes.join(parts, "doc_id", "left").select(*digest, F.coalesce("component", "doc_id").alias("component_id"))
    return (found.select("doc_id", *digest).join(named, digest, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, similarity=0.85)
