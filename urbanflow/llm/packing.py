"""Packing of documents into training sequences of a fixed length, best fit decreasing.

Only texts longer than a sequence are cut.  Pieces are placed from the longest to
the shortest, each into the fullest sequence that still has room for it.  A
segment tree over the free room finds that sequence in logarithmic time.

The choice depends on lengths alone, and there are at most ``capacity`` of them.
So one histogram of lengths is packed for the whole corpus: sequences with equal
room are handled as one run, and pieces of equal length go into them together.
The resulting plan is small however many documents there are; each piece then
looks up its place by its number among the pieces of its length.

A null text is an empty one: it has only the end token.  Repeated rows are packed
as often as they occur, an empty table has no pieces, and very long texts are
encoded one at a time.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.llm.subwords import encoder
from urbanflow.sources.tables import persist_result

CAPACITY = 4096
END_ID = 1
#: Parts in which the pieces of one length are numbered, and the pieces a part holds before there are more parts.
BUCKETS = 64
PIECES_PER_BUCKET = 200_000
#: Texts whose ids a task holds at once.
TEXTS_AT_ONCE = 128


class RoomTree:
    """Segment tree over free room 1..capacity; a leaf is set while a sequence has exactly that room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.nodes = bytearray(2 * self.leaves)

    def set(self, room: int, there: bool) -> None:
        i = room + self.leaves
        self.nodes[i] = there
        while i > 1:
            i //= 2
            self.nodes[i] = self.nodes[2 * i] | self.nodes[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length``, or None."""
        i = length + self.leaves
        if self.nodes[i]:
            return length
        while i > 1 and (i & 1 or not self.nodes[i + 1]):
            i //= 2
        if i <= 1:
            return None
        i += 1
        while i < self.leaves:
            i = 2 * i if self.nodes[2 * i] else 2 * i + 1
        return i - self.leaves


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Each row (length, first, until, per_sequence, sequence, offset) places the
    pieces numbered first..until-1 of that length: ``per_sequence`` of them in
    each sequence from ``sequence`` on, starting at ``offset``.
    """
    runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # free room: (first sequence, how many)
    tree, opened, plan = RoomTree(capacity), 0, []

    def free(room: int, first: int, many: int) -> None:
        if room and many:
            runs[room].append((first, many))
            tree.set(room, True)

    for length in sorted((n for n, many in histogram.items() if many), reverse=True):
        placed, total = 0, histogram[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, many = opened, -(-(total - placed) // (capacity // length))
                opened += many
            else:
                first, many = runs[room].popleft()
                if not runs[room]:
                    tree.set(room, False)
            each = room // length
            used = min(many, -(-(total - placed) // each))
            until = min(total, placed + used * each)
            plan.append((length, placed, until, each, first, capacity - room))
            last = until - placed - (used - 1) * each
            free(room, first + used, many - used)
            free(room - each * length, first, used - (last < each))
            if last < each:
                free(room - last * length, first + used - 1, 1)
            placed = until
    return plan


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Tokenized pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * keep_ids)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_one
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows, parts = [], []
                some = batch.slice(first, TEXTS_AT_ONCE)
                for doc, text in zip(some.column(0).to_pylist(), some.column(1)):
                    ids = encode(text.as_py()) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                        if keep_ids:
                            parts.append(part)
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                if keep_ids:
                    offsets = np.cumsum([0] + [len(p) // 4 for p in parts], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    sql = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("body")).mapInArrow(cut, sql)


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place in a sequence.

    Pieces are numbered within their length in two steps, by hashed buckets and
    by the buckets' sizes, so that a very common length is spread over tasks.
    """
    spark = docs.sparkSession
    pieces = persist_result(token_pieces(docs, doc_id, text, tokenizer, capacity, end_id, keep_ids), "token-pieces")
    buckets = max(BUCKETS, pieces.count() // PIECES_PER_BUCKET)
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_many"))
    before = F.sum("_many").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_many")
    sizes = persist_result(sizes.withColumn("_before", before), "length-counts")

    histogram = {r["length"]: r["many"] for r in sizes.groupBy("length").agg(F.sum("_many").alias("many")).collect()}
    plan = spark.createDataFrame(
        plan_packing(histogram, capacity),
        "length bigint, _first bigint, _until bigint, _each bigint, _sequence bigint, _offset bigint")

    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("_local", F.row_number().over(order) - 1)
                .join(sizes.select("length", "_bucket", "_before"), ["length", "_bucket"])
                .withColumn("_number", F.col("_before") + F.col("_local")))
    places = numbered.join(F.broadcast(plan), "length").where(
        (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_until")))
    at = F.col("_number") - F.col("_first")
    return places.select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
        (F.col("_sequence") + F.floor(at / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).cast("bigint").alias("offset"))
