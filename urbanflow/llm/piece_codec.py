"""Encoding of texts to the ids of a merge-type piece vocabulary, and back.

Merging characters by rank leaves every prefix of a text with one last piece of
its own.  An automaton lists the pieces that end at each character; the last
piece of that prefix is the one that may follow the last piece of the prefix
before it.  Two pieces may follow each other when merging their joint characters
yields the same two pieces, which their own merges tell.  The table of last pieces
is filled from left to right, and the ids are read off backwards.

A space is written as a mark before the next word and one more opens the text, so
texts are cut into words first, and each worker keeps the ids of words it has met.
Characters outside the vocabulary become one id for each of their bytes.

Null and empty texts have no ids.  Texts of any length are encoded word by word;
rows are returned as often as they occur.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Letters that no piece joins to other characters than the space before them.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Words, and pairs of pieces, whose results a worker keeps.
CACHED_WORDS = 400_000
CACHED_PAIRS = 1_000_000
TEXTS_AT_ONCE = 128
_CODECS: dict[str, "PieceCodec"] = {}

codecs.register_error("one_mark_per_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """A vocabulary with its merges, its automaton and what the worker has met."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_file=path)
        probe = " ﬁ  a "
        if source.decode(source.encode(probe)) != probe:
            raise ValueError("the vocabulary changes texts before it splits them")
        every = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in every]
        self.scores = [source.get_score(i) for i in every]
        self.ids = {self.pieces[i]: i for i in every if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.silent = {i for i in every if source.is_control(i)}
        self.plain = [b""] * len(self.pieces)
        self.plain[source.unk_id()] = source.decode([source.unk_id()]).encode("utf-8")
        for piece, i in self.ids.items():
            self.plain[i] = piece.replace(SPACE, " ").encode("utf-8")
        for byte, i in enumerate(self.bytes):
            self.plain[i] = bytes([byte])

        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.reached(piece):
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{SPACE}{LATIN}][{LATIN}]")
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if any(map(mixed.search, self.ids)) else
                              f"{SPACE}*(?:[{LATIN}]+|[^{SPACE}{LATIN}]+)|{SPACE}+")
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def reached(self, piece: str) -> bool:
        """Whether merging its characters yields the piece; keeps the two pieces of its last merge."""
        parts = list(piece)
        while len(parts) > 1:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:])]
            found = [(-self.scores[i], at) for at, i in enumerate(joined) if i is not None]
            if not found:
                return False
            at = min(found)[1]
            if len(parts) == 2:
                self.halves[self.ids[piece]] = (self.ids[parts[0]], self.ids[parts[1]])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0] in self.ids

    def compatible(self, a: int, b: int) -> bool:
        """Whether no merge crosses the border of two neighbouring pieces.

        Their merges are taken back, the latest first.  At each step the two pieces
        at the border must not have a merge that would have come before the one
        taken back; of equal ranks the leftmost comes first.
        """
        pieces, ids, scores, halves = self.pieces, self.ids, self.scores, self.halves
        later, last_left = float("-inf"), False
        while True:
            across = ids.get(pieces[a] + pieces[b])
            if across is not None and (scores[across] > later or scores[across] == later and not last_left):
                return False
            left, right = halves.get(a), halves.get(b)
            if left and (not right or scores[a] < scores[b]):
                later, last_left, a = scores[a], True, left[1]
            elif right:
                later, last_left, b = scores[b], False, right[0]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        pairs = self.pairs
        for end, found in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - found[1]]
                if before is not None:
                    pair = before[0] << 32 | found[0]
                    if pair not in pairs:
                        pairs[pair] = self.compatible(before[0], found[0])
                    if not pairs[pair]:
                        continue
                last[end + 1] = found
        ids, at = [], len(word)
        while at:
            if last[at] is None:
                ids.extend(self.bytes[b] for b in reversed(word[at - 1].encode("utf-8")))
                at -= 1
            else:
                ids.append(last[at][0])
                at -= last[at][1]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed 32-bit ids of a text."""
        if not text:
            return b""
        words = self.cut.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.words.get, words))
        if None in found:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            for word in set(words).difference(self.words):
                self.words[word] = self.encode_word(word)
            found = map(self.words.__getitem__, words)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; the space that opens a text is dropped, and stray bytes become replacement characters."""
        first = next((i for i in ids if self.plain[i]), None)
        opened = first is not None and self.pieces[first].startswith(SPACE)
        runs, start = [], 0
        for at in [] if self.silent.isdisjoint(ids) else [k for k, i in enumerate(ids) if i in self.silent]:
            runs.append(ids[start:at])
            start = at + 1
        texts = (b"".join(map(self.plain.__getitem__, run)) for run in (*runs, ids[start:]))
        return "".join(t.decode("utf-8", "one_mark_per_byte") for t in texts)[opened:]


def codec(path: str) -> PieceCodec:
    """The worker's codec for a vocabulary file."""
    if path not in _CODECS:
        _CODECS[path] = PieceCodec(path)
    return _CODECS[path]


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text."""
    path = _vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = codec(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                packed = [one(t.as_py()) for t in part.column(1)]
                offsets = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of each array of ids; null for null."""
    path = _vocabulary(vocabulary)

    def decode(column: pa.Array) -> pa.Array:
        one = codec(path).decode
        return pa.array([None if i is None else one(i.as_py()) for i in column], pa.string())

    return F.arrow_udf(decode, "string")(ids)
