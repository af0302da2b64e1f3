"""Language of a text: the language whose dictionary compresses it best."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.compression import compressor, id_remainder, labelled_sample
from cohortlab.session import ship_package

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 200   # documents that a language's dictionary is taken from
CHARS_PER_TEXT = 300
WINDOW_BYTES = 1_000
# A choice is reliable if the next language takes this many bytes more, and this share.
LEAST_BYTES, LEAST_SHARE = 3, 0.01
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words between single spaces: case, digits and markup say nothing of the language."""
    return f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode()


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """One raw-content dictionary for each non-null ``lang`` of ``docs``.

    Each is made of up to ``TEXTS_PER_LANGUAGE`` documents drawn by their id,
    with ``CHARS_PER_TEXT`` characters from anywhere in each: its size doesn't
    depend on the corpus.
    """
    labels = docs.where("text is not null").select("doc_id", F.col("lang").alias("label"))
    texts, _ = labelled_sample(docs, labels, TEXTS_PER_LANGUAGE, CHARS_PER_TEXT)
    return {lang: b"".join(map(_letters, own)) for lang, own in sorted(texts.items())}


def identify_language(docs: DataFrame, languages: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, reliable`` for each row of ``doc_id, text``.

    The whole text is compressed in windows with every dictionary, and the
    smallest sum wins; ties go to the language that sorts first.  ``score`` is
    the share of the winner when each byte more halves a language's odds.
    ``reliable`` is false where the margin is too narrow to trust.  Null
    texts, texts without a letter and all texts when no language is known are
    ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    names = sorted(languages)

    def identify(batches):
        import pyarrow as pa

        coders = [compressor(languages[n], "GREEDY") for n in names]
        for batch in batches:
            out = {"lang_pred": [], "score": [], "reliable": []}
            for text, known in zip(batch["text"], batch["letters"].to_pylist()):
                if not known or not names:
                    row = (UNKNOWN, 0.0, False)
                else:
                    data = _letters(text.as_py())
                    parts = [data[i:i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]
                    sizes = [sum([len(c.compress(p)) for p in parts]) for c in coders]
                    best = min(sizes)
                    others = sorted(sizes)[1:]
                    score = 1 / (1 + sum(2.0 ** max(-1000, best - s) for s in others))
                    margin = min(others, default=1 << 62) - best
                    row = (names[sizes.index(best)], score, margin >= max(LEAST_BYTES, LEAST_SHARE * best))
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **{
                k: pa.array(v, t) for (k, v), t in zip(out.items(), (pa.string(), pa.float64(), pa.bool_()))}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents takes no part in the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    found = identify_language(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")
