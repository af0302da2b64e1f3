"""Token ids of whole texts, with the ids of frequent words kept per worker.

The vocabularies here split a text at white space and between letters and
punctuation before they merge anything, so a text's ids are the ids of its
words, one after the other.  A word's ids are looked up when the worker has
met it before, and computed by the ``tokenizers`` library otherwise.  Texts in
which the split depends on more than one word are encoded as a whole.
"""

from __future__ import annotations

import os
import re
import sys
from array import array

import numpy as np

# A space goes with the word after it only if that word starts with a character
# that is certainly not white space.  NUL marks the cuts between words.
_UNCUT = re.compile(r" (?![!-~¡-ᙿ぀-힣])|\0")
# Words of Latin letters, full stops, commas and lone line feeds have known cuts.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ.,\n]+")
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[.,]+|\n")
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write a byte that has no visible Latin-1 character as
# the next free character from code 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
_MOST_WORDS = 400_000
_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Words are remembered in two generations of ``remember`` each.  A full
    generation replaces the older one, and words met again move to the newer,
    so that frequent words stay.  Forgetting a word costs time, never an id.
    """

    def __init__(self, tokenizer_file: str, remember: int = _MOST_WORDS):
        self.remember = remember
        # Spark runs a worker on each core; threads inside one would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_pack_ids(e.ids) for e in found]

    def _word_ids(self, word: str) -> bytes:
        """One word of Latin letters needs only the merges, not the split before them."""
        raw = word.lower() if self.lower else word
        space, raw = (self.space, raw[1:]) if raw[0] == " " else ("", raw)
        if not raw.isascii():
            raw = raw.encode().decode("latin-1").translate(_BYTE_CHARS)
        return _pack_ids([t.id for t in self.model.tokenize(space + raw)])

    def _learn(self, words: set[str]) -> None:
        known, older = self.known, self.older
        cut = {}
        for w in words:
            if w in older:
                known[w] = older[w]
            else:
                cut[w] = _PARTS.findall(w) if _PLAIN.fullmatch(w) and "\n\n" not in w else [w]
        other = []
        for parts in cut.values():
            for p in parts:
                if p not in known:
                    if _WORD.fullmatch(p):
                        known[p] = self._word_ids(p)
                    else:
                        other.append(p)
        if other:
            known.update(zip(other, self._ids(other)))
        for w, parts in cut.items():
            if len(parts) != 1:
                known[w] = b"".join([known[p] for p in parts])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self.known) > self.remember:
            self.known, self.older = {"": b""}, self.known
        get, out = self.known.get, []
        for text in texts:
            if not text or _UNCUT.search(text):
                out.append(self._ids([text])[0] if text else b"")
                continue
            words = text.replace(" ", "\0 ").split("\0")
            ids = list(map(get, words))
            if None in ids:
                self._learn({w for w, i in zip(words, ids) if i is None})
                ids = map(get, words)
            out.append(b"".join(ids))
        return out


def encoder(tokenizer_file: str, remember: int = _MOST_WORDS) -> WordEncoder:
    """This worker's encoder for a tokenizer file; it is kept for the worker's next tasks."""
    key = (tokenizer_file, remember)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(*key)
    return _ENCODERS[key]
