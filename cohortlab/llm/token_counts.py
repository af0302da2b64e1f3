"""How many tokens a unigram tokenizer makes of a text, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word.  Going from
left to right, each position keeps the best score of any split up to it and the
number of pieces in that split.  Ties go to the split whose last piece is the
longest, as in the tokenizer; characters that no piece covers count by their
bytes.  Words are independent, so the counts of frequent words are remembered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import ship_package

SPACE = "▁"
_MOST_WORDS = 500_000
_COUNTERS: dict[str, PieceCounter] = {}


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a sentencepiece vocabulary, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts pieces of the best split under ``pieces``, pairs of text and score."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # What the tokenizer charges for a character outside the vocabulary.
        self.unknown = min(score for _, score in pieces) - 10
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            best, pieces, single = None, 0, False
            for length, score in ends[end - 1]:  # the longest first
                start = end - length
                single = single or length == 1
                total = score + scores[start]
                if best is None or total > best:
                    best, pieces = total, counts[start] + 1
            if not single:
                total = self.unknown + scores[end - 1]
                if best is None or total > best:
                    best, pieces = total, counts[end - 1] + len(word[end - 1].encode())
            scores[end], counts[end] = best, pieces
        return counts[n]

    def count(self, text: str | None) -> int:
        """Tokens of a text; null and empty texts have none."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        words = text.split(SPACE)
        if text[0] == SPACE:
            del words[0]
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        known = self.known
        found = list(map(known.get, words))
        if None in found:
            for word, n in zip(words, found):
                if n is None and word not in known:
                    known[word] = self.count_word(SPACE + word)
            found = map(known.__getitem__, words)
        return sum(found)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` of each whole text under the pieces and scores of a sentencepiece vocabulary."""
    ship_package(docs.sparkSession)

    def count(batches):
        import pyarrow as pa

        if model_file not in _COUNTERS:
            _COUNTERS[model_file] = PieceCounter(read_pieces(model_file))
        counter = _COUNTERS[model_file]
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), file)
