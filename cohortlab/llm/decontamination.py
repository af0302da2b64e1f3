"""Find benchmark passages in documents by Wu-Manber search over words.

The patterns are the windows of each benchmark item.  Patterns of one length
form a group: a shift table over pairs of adjacent words tells how far the
search may jump, a pair that can end a pattern leads to the bucket of patterns
with that suffix, and comparing the words confirms the occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.spans import join_spans
from cohortlab.session import checkpointed, ship_package

WINDOW_WORDS = 10
# Windows searched for in one pass over the documents; a longer list takes more passes.
BLOCK_WINDOWS = 200_000
_OTHER = bytes(i for i in range(128) if not chr(i).isalnum())
_WORD_BYTES = bytes.maketrans(bytes(range(65, 91)) + _OTHER, bytes(range(97, 123)) + b" " * len(_OTHER))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split() if text else []


class WordSearch:
    """Wu-Manber search for patterns of one length, given as ``{words: item ids}``."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set]):
        self.size = len(next(iter(patterns)))
        self.block = min(2, self.size)
        self.shift: dict = {}
        self.buckets: dict = {}
        self.far = self.size - self.block + 1
        for words, items in patterns.items():
            for end in range(self.block, self.size + 1):
                key = words[end - 1] if self.block == 1 else (words[end - 2], words[end - 1])
                self.shift[key] = min(self.shift.get(key, self.far), self.size - end)
            # The first word splits suffixes that many patterns share.
            self.buckets.setdefault((key, words[0]), []).append((list(words), items))

    def find(self, words: list[bytes]):
        """Yield ``(start, items)`` for each occurrence, in order."""
        size, shift, far, n = self.size, self.shift, self.far, len(words)
        keys = words if self.block == 1 else [None, *zip(words, words[1:])]
        at = size - 1
        while at < n:
            jump = shift.get(keys[at], far)
            if jump:
                at += jump
                continue
            start = at - size + 1
            for pattern, items in self.buckets.get((keys[at], words[start]), ()):
                if words[start:at + 1] == pattern:
                    yield start, items
            at += 1


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``words`` of each distinct window; shorter items are one window, items without words none."""
    ship_package(benchmark.sparkSession)

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            ids, out = [], []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    ids.append(item)
                    out.append(b" ".join(words[i:i + window]))
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(ids, batch["item_id"].type), "words": pa.array(out, pa.binary())})

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"item_id {kind}, words binary").distinct()


def _search(docs: DataFrame, block: dict[bytes, set]) -> DataFrame:
    """``docs`` with ``n_words, hits, items`` in place of ``_text``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    kept = [c for c in docs.columns if c != "_text"]

    def find(batches):
        import pyarrow as pa

        groups: dict[int, dict] = {}
        for joined, items in shared.value.items():
            words = tuple(joined.split(b" "))
            groups.setdefault(len(words), {})[words] = items
        searches = [WordSearch(g) for _, g in sorted(groups.items())]
        for batch in batches:
            counts, spans, found = [], [], []
            for text in batch["_text"]:
                words, hits, items = words_of(text.as_py()), [], set()
                for s in searches:
                    for start, own in s.find(words):
                        hits.append((start, start + s.size))
                        items |= own
                merged = []
                for a, b in sorted(hits):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged])
                found.append(sorted(items))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in kept} | {
                "n_words": pa.array(counts, pa.int64()), "hits": pa.array(spans, pa.list_(span)), "items": pa.array(found, pa.list_(pa.string()))})

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.mapInArrow(find, f"{fields}n_words long, hits array<struct<start:long,end:long>>, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_windows: int = BLOCK_WINDOWS, keep: list[str] | tuple = ("doc_id",)) -> DataFrame:
    """Where benchmark windows occur in each document.

    Returns the columns ``keep`` of ``docs`` with ``n_words, hits, items``: ``hits``
    are the joined word ranges (end exclusive) inside occurrences, ``items`` the
    ids, as sorted strings, of the items that occur.  Columns of these names can't be
    kept.  Null and empty texts have no words; an empty benchmark or one of nulls
    hits nothing.  Every row gives one row, also if ids repeat or are null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    searched = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    # A block is what one broadcast holds; the driver never has more than one.
    windows = item_windows(benchmark, window).where("item_id is not null").groupBy("words").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))
    windows = checkpointed(windows, "benchmark-windows")
    several = windows.count() > block_windows
    if several:
        # Rows are numbered and written once, so that all passes tell them apart alike.
        staged = checkpointed(searched.withColumn("_row", F.monotonically_increasing_id()), "searched-texts")
        searched = staged.select("_row", "_text")
    passes, block = [], {}
    for row in windows.toLocalIterator():
        block[bytes(row["words"])] = set(row["items"])
        if len(block) == block_windows:
            passes.append(_search(searched, block))
            block = {}
    if block or not passes:
        passes.append(_search(searched, block))
    if not several:
        return passes[0]
    found = reduce(DataFrame.unionByName, passes).groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        join_spans(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return staged.drop("_text").join(found, "_row").drop("_row")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
