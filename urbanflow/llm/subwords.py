"""Token ids of whole texts, with each distinct word encoded once per worker.

The vocabulary files in use never join characters across white space, so the
ids of a text are the ids of its words one after another.  Letters are split
from the punctuation that follows them, so a word of letters goes straight to
the vocabulary's merges and its closing marks are looked up.  A worker keeps the
ids of the words it has met, as packed 32-bit integers, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from array import array

CACHED_WORDS = 150_000
#: Lower-case letters of Western European languages, then marks that start no special token or contraction.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-;=-@\[-`{}~]*)")
_ENCODERS: dict[str, "WordEncoder"] = {}


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts to packed unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.letters = byte_letters()

    def whole(self, words: list[str]) -> list[bytes]:
        """Packed ids by the complete tokenizer."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode words that are not known yet."""
        known, marks, merge, letters = self.known, self.marks, self.tokenizer.model.tokenize, self.letters
        odd = []
        for word in words:
            plain = _PLAIN.fullmatch(word.decode("utf-8"))
            if plain is None:
                odd.append(word)
                continue
            stem, closing = plain.groups()
            if closing not in marks:
                if len(marks) > CACHED_WORDS // 10:
                    marks.clear()
                    marks[""] = b""
                marks[closing] = self.whole([closing])[0]
            stem = stem if stem.isascii() else stem.encode("utf-8").decode("latin-1").translate(letters)
            known[word] = array("I", [t.id for t in merge(stem)]).tobytes() + marks[closing]
        for at in range(0, len(odd), 5000):
            part = odd[at:at + 5000]
            known.update(zip(part, self.whole([w.decode("utf-8") for w in part])))

    def encode_one(self, text: bytes | None) -> bytes:
        """Packed ids of a text; its case is dropped unless it may hold a special token."""
        if not text:
            return b""
        words = (text if b"<|" in text else text.lower()).split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                self.learn(set(words))
            else:
                self.learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.known.__getitem__, words)
        return b"".join(found)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Packed ids of each text."""
        return [self.encode_one(t) for t in texts]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
