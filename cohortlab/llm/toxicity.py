"""Toxicity of a text: words that compress much better once toxic words are at hand.

Two zstandard dictionaries hold the same ordinary words; one of them also
holds the words that are typical of toxic text.  The windows are single words
in a fixed frame, so a window that the second dictionary makes much shorter
repeats toxic wording, in whole or by its stem.  Where ordinary words share
their letters, single toxic words save little, but toxic texts hold more words
with typical beginnings.  So a text's largest saving and its share of such words
are each turned into a probability by steps fitted to labelled texts, and the
greater one counts.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cohortlab.llm.compression import compressor, id_remainder, labelled_sample
from cohortlab.session import ship_package

TOXIC_TEXTS, ORDINARY_TEXTS = 1_000, 3_000  # most labelled texts that the fit uses
ORDINARY_WORDS = 6_000  # of the most frequent, and again of those that resemble toxic words
# A typical word stands in this share of toxic texts and is so many times rarer elsewhere.
TYPICAL_SHARE, TYPICAL_RATIO = 0.02, 8
THRESHOLD = 0.3
# Letters of the beginnings that may be typical; shorter ones find fewer toxic texts
# when one half of the labelled texts is judged by the other.
STEMS = range(5, 9)
_MOST_WORDS = 300_000
_WORDS = re.compile(r"[^\W\d_]+")
_FRAME = " = the carrier of every window ="


def _parts(word: str) -> list[str]:
    """A word, closed by a space, and its beginnings."""
    return [f"{word} ", *[word[:k] for k in STEMS if k < len(word)]]


def _typical_parts(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words and beginnings that are typical of toxic texts, in any language."""
    n, m = max(1, len(toxic)), max(1, len(ordinary))
    least = max(2, TYPICAL_SHARE * n)
    texts = Counter(p for text in toxic for p in {p for w in set(_WORDS.findall(text.lower())) for p in _parts(w)})
    often = {p for p, c in texts.items() if c >= least}

    found, elsewhere = (_contexts(own, lambda word: [p for p in _parts(word) if p in often]) for own in (toxic, ordinary))
    return {p for p, c in found.items() if c >= least and c / n > TYPICAL_RATIO * (elsewhere[p] + 0.5) / m}


def _contexts(texts: list[str], keys=lambda word: (word,)) -> Counter:
    """How many different pairs of neighbours each word, or each of its ``keys``, has, so that copies of a text count once."""
    seen: set[int] = set()  # hashes, as there are as many neighbours as words
    counts: Counter = Counter()
    for text in texts:
        words = ["", *_WORDS.findall(text.lower()), ""]
        for before, word, after in zip(words, words[1:], words[2:]):
            for key in keys(word):
                place = hash((before, key, after))
                if place not in seen:
                    seen.add(place)
                    counts[key] += 1
    return counts


class WordWindows:
    """Bytes saved on a text's windows by the toxic dictionary, and the windows with typical parts."""

    def __init__(self, ordinary: str, toxic: str, parts: list[str]):
        # Two bytes a letter make the match of a short word worth its cost.
        self.plain = compressor(f"{ordinary}{_FRAME}".encode("utf-16-le"), "BTOPT")
        self.toxic = compressor(f"{ordinary} {toxic}{_FRAME}".encode("utf-16-le"), "BTOPT")
        self.parts = set(parts)
        self.known: dict[str, tuple[int, bool]] = {}

    def _saving(self, word: str) -> int:
        window = f"{_FRAME} {word} ".encode("utf-16-le", "surrogatepass")
        return len(self.plain.compress(window)) - len(self.toxic.compress(window))

    def measure(self, text: str | None) -> tuple[int, int]:
        """The largest saving of any word, and typical words in 10,000; zeros for texts without words."""
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        known, most, typical = self.known, 0, 0
        words = set(_WORDS.findall(text.lower())) if text else ()
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self._saving(word), not self.parts.isdisjoint(_parts(word))
            most = max(most, found[0])
            typical += found[1]
        # A single word tells little in a short text.
        return most, 10_000 * typical // (len(words) + 20)


def _steps(cases: list[tuple[int, float, float]]) -> list[tuple[int, float]]:
    """Rising steps ``(least value, probability)`` from ``(value, toxic weight, weight)``.

    Neighbouring values are pooled until their toxic shares rise.
    """
    pools: list[list[float]] = []
    for saving, toxic, weight in sorted(cases):
        pools.append([saving, toxic, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, toxic, weight = pools.pop()
            pools[-1][1] += toxic
            pools[-1][2] += weight
    return [(int(s), (t + 0.01) / (w + 0.1)) for s, t, w in pools]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit the dictionaries and steps to ``labels`` of ``doc_id, toxic`` (0 or 1).

    The fit uses a sample of at most about ``TOXIC_TEXTS`` and
    ``ORDINARY_TEXTS`` labelled documents.  The words come from one half of
    it and the steps from the other, both from whole texts.  Without toxic labels
    every text scores 0.
    """
    texts, sizes = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)"),
                                   {0: ORDINARY_TEXTS, 1: TOXIC_TEXTS})
    toxic, ordinary = texts.get(1, []), texts.get(0, [])
    often, elsewhere = _contexts(toxic[::2]), _contexts(ordinary[::2])
    n, m = max(1, len(toxic[::2])), max(1, len(ordinary[::2]))
    typical = {w for w, c in often.items() if c >= max(2, TYPICAL_SHARE * n) and c / n > TYPICAL_RATIO * (elsewhere[w] + 0.5) / m}
    # Ordinary words that share letters with toxic ones stand in both dictionaries, so that only the rest tells.
    pieces = {w[i:i + 4] for w in typical for i in range(len(w) - 3)}
    by_use = sorted((w for w in elsewhere if w not in typical), key=lambda w: (-elsewhere[w], w))
    related = [w for w in by_use if any(w[i:i + 4] in pieces for i in range(len(w) - 3))][:ORDINARY_WORDS]
    near = set(related)
    common = [w for w in by_use if w not in near][:ORDINARY_WORDS]
    model = {"ordinary": " ".join([*common[::-1], *related[::-1]]),
             "toxic": " ".join(sorted(typical, key=lambda w: (often[w], w))),
             "parts": sorted(_typical_parts(toxic[::2], ordinary[::2])), "steps": [[(0, 0.0)], [(0, 0.0)]]}
    if typical or model["parts"]:
        windows, cases = WordWindows(model["ordinary"], model["toxic"], model["parts"]), (Counter(), Counter())
        for label, own in ((0, ordinary[1::2]), (1, toxic[1::2])):
            for text in own:
                for value, seen in zip(windows.measure(text), cases):
                    seen[value, label] += sizes[label] / len(own) / sum(sizes.values()) * 1000
        model["steps"] = [_steps([(v, seen[v, 1], seen[v, 0] + seen[v, 1]) for v in {v for v, _ in seen}]) or [(0, 0.0)] for seen in cases]
    return model


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 for each whole text.

    Null and empty texts score as texts without a toxic word.  All rows and
    columns stay; a column named ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")
    steps = [sorted(own) for own in model["steps"]]

    def score(batches):
        import pyarrow as pa

        windows = WordWindows(model["ordinary"], model["toxic"], model["parts"]) if model["toxic"] or model["parts"] else None
        for batch in batches:
            found = []
            for text in batch["text"]:
                values = windows.measure(text.as_py()) if windows else (0, 0)
                found.append(max(max([p for least, p in own if least <= value], default=own[0][1]) for value, own in zip(values, steps)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, "toxicity"])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add("toxicity", DoubleType()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents takes no part in the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
