"""Token ids of whole texts, with each distinct word encoded once per worker.

Blank space always separates tokens in the word tokenizers used here, so the
ids of a text are the ids of its words in turn. Words repeat far more than
texts do, which makes a small table of known words much faster than encoding
each text.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Bytes of words and ids kept in each of the two generations of the table, with so many more for each word.
KNOWN_BYTES, WORD_BYTES = 48 << 20, 100
MARKS = ".,;:!?"
#: Above this code point letters take the tokenizer's own normaliser.
PLAIN_LIMIT = "ɐ"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word tokenizer in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a visible character: itself, or one from 256 up."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Encode texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.held = 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _letters_only(self, word: str) -> bytes:
        """One word of plain letters, past the tokenizer's normaliser and splitter."""
        plain = unicodedata.normalize("NFC", word).lower()
        if plain != word:
            return self._lookup(plain)
        seen = plain.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.model.tokenize(seen)], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word.isalpha() and max(word) < PLAIN_LIMIT:
            return self._letters_only(word)
        if len(word) > 1 and word[-1] in MARKS and word[:-1].isalpha() and max(word) < PLAIN_LIMIT:
            return self._lookup(word[:-1]) + self._lookup(word[-1])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _lookup(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.older.get(word)
            self.known[word] = ids = self._word(word) if ids is None else ids
            self.held += WORD_BYTES + len(word) + len(ids)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without added special tokens."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for word in set().union(*split).difference(self.known):
            self._lookup(word)
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if self.held > KNOWN_BYTES:
            self.older, self.known, self.held = self.known, {}, 0
        return encoded


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder, which keeps its known words from task to task."""
    return WordEncoder(definition)
