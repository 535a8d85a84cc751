"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once would save.

Every sequence of first turns is a node.  Most nodes lie in the tail of a single
conversation, and a count-min sketch of all prefix digests finds them: an estimate
of one proves that no other conversation has the prefix.  What follows such a
prefix is emitted where it is.  Only prefixes whose parent may be shared are
shuffled and grouped exactly.

The least conversation of a node names it, so the nodes of one conversation form
a chain that hangs below a node of another.  Sums over subtrees are running sums
along the chains, once the totals of whole chains have been handed up.

The sketch has a fixed size.  With very many prefixes more estimates exceed one and
more rows are shuffled; the result stays the same.  Very long conversations are
hashed in blocks, and ids of conversations that end in one node are joined in
ranges, so neither gathers in one task.

Null roles and texts are empty.  Conversations without turns belong to the root.
Rows without a conversation are left out, and an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.llm.sizes import broadcast_known
from urbanflow.sources.tables import persist_result

BLOCK = 256
#: Counters in each of the sketch's two rows, and in a slice of a row.
CELLS = 1 << 24
SLICE = 1 << 16
#: Width of the ranges of conversation ids that are joined to one text.
ID_RANGE = 1 << 14
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn of ``conv``, ``position``, ``role`` and ``text``: the digests ``x``, ``y`` of all turns up to it and ``px``, ``py`` of those before it."""
    body = F.coalesce("text", F.lit(""))
    rows = turns.select("conv", "position", F.floor(F.col("position") / BLOCK).alias("block"), F.char_length(body).cast("bigint").alias("chars"),
                        *[F.xxhash64(F.lit(seed), "position", F.coalesce("role", F.lit("")), body).alias(n) for seed, n in enumerate("ab")])
    blocks = rows.groupBy("conv", "block").agg(F.bit_xor("a").alias("ba"), F.bit_xor("b").alias("bb"), F.max("position").alias("end"))
    every, before = Window.partitionBy("conv"), Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv", "block", F.max("end").over(every).alias("turns"),
                           *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("ba", "bb")])
    within = Window.partitionBy("conv", "block").orderBy("position")
    rolled = rows.withColumns({"x": F.bit_xor("a").over(within), "y": F.bit_xor("b").over(within)}).join(blocks, ["conv", "block"])
    x, y = F.col("x").bitwiseXOR(F.col("ba")), F.col("y").bitwiseXOR(F.col("bb"))
    return rolled.select("conv", F.col("position").alias("depth"), "chars", (F.col("position") == F.col("turns")).alias("last"),
                         x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("a")).alias("px"), y.bitwiseXOR(F.col("b")).alias("py"))


def _cells(digests: pa.Array) -> np.ndarray:
    return digests.to_numpy() & (CELLS - 1)


def repeated_cells(digests: DataFrame) -> np.ndarray:
    """Packed bits of the counters that reached two, a row for each of the columns ``x`` and ``y``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CELLS), dtype=np.uint8)
        for batch in batches:
            for row, column in zip(counts, batch.columns):
                cells, times = np.unique(_cells(column), return_counts=True)
                row[cells] = np.minimum(row[cells] + times, 2)
        for at, part in enumerate(counts.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([np.packbits(part >= n).tobytes()]) for n in (1, 2))], ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *planes in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(p, np.uint8) for p in planes)
                if at in held:
                    once, twice = once | held[at][0], twice | held[at][1] | once & held[at][0]
                held[at] = once, twice
        kept = {at: twice.tobytes() for at, (_, twice) in held.items() if twice.any()}
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.int64()), pa.array(list(kept.values()), pa.binary())], ["slice", "twice"])

    parts = digests.select("x", "y").mapInArrow(count, "slice bigint, once binary, twice binary").repartition("slice")
    bits = np.zeros((2 * CELLS // SLICE, SLICE // 8), dtype=np.uint8)
    for r in parts.mapInArrow(merge, "slice bigint, twice binary").collect():
        bits[r["slice"]] = np.frombuffer(r["twice"], np.uint8)
    return bits.reshape(2, -1)


def _maybe_shared(rows: DataFrame, bits: np.ndarray) -> Column:
    """Whether the prefix before the turn has an estimate over one; the root counts as shared."""
    sketch = rows.sparkSession.sparkContext.broadcast(bits)

    def look_up(*digests: pa.Array) -> pa.Array:
        found = [sketch.value[row][c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1 for row, c in enumerate(map(_cells, digests))]
        return pa.array((found[0] & found[1]).astype(bool))

    return (F.col("depth") == 1) | F.arrow_udf(look_up, "boolean")("px", "py")


def _ends(ended: DataFrame) -> DataFrame:
    """``x``, ``y`` and ``ends``, the digest of the ascending ids in ``conv``, joined by commas."""
    ranges = (ended.groupBy("x", "y", F.floor(F.col("conv") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["x", "y", "ends"])

    sorted_ = ranges.repartition("x", "y").sortWithinPartitions("x", "y", "range")
    return sorted_.select("x", "y", "ids").mapInArrow(digest, "x bigint, y bigint, ends string")


def _with_subtrees(shared: DataFrame) -> DataFrame:
    """``shared`` with ``leaves`` and ``saved`` summed over subtrees; needs ``conv``, ``depth``, ``parent`` and the nodes' own values."""
    def total(*names: str) -> list[Column]:
        return [F.sum(n).alias(n) for n in names]

    chains = persist_result(shared.groupBy("conv").agg(F.min(F.struct("depth", "parent")).alias("top"), *total("leaves", "saved"))
                            .select("conv", (F.col("top.depth") - 1).alias("depth"), F.col("top.parent").alias("parent"), "leaves", "saved"), "trie-chains")
    above = chains.where("depth >= 0").select("conv", "depth", "parent")
    arrived = []
    handed = chains.where("depth >= 0").drop("conv")
    while not handed.isEmpty():
        handed = persist_result(handed.groupBy("parent", "depth").agg(*total("leaves", "saved")), "chain-totals")
        arrived.append(handed.withColumnRenamed("parent", "conv"))
        handed = arrived[-1].groupBy("conv").agg(*total("leaves", "saved")).join(above, "conv").drop("conv")
    values = shared.select("conv", "depth", "leaves", "saved")
    for more in arrived:
        values = values.unionByName(more)
    below = Window.partitionBy("conv").orderBy(F.desc("depth"))
    sums = values.groupBy("conv", "depth").agg(*total("leaves", "saved")).select("conv", "depth", *[F.sum(n).over(below).alias(n) for n in ("leaves", "saved")])
    return shared.drop("leaves", "saved").join(sums, ["conv", "depth"])


def conversation_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per node with the columns of ``NODE``.

    ``conversations`` lists every ``conv``; ``turns`` has ``conv``, ``position``
    (1, 2, ... within each), ``role`` and ``text``.  ``conv_id`` is the node's
    least conversation and ``ends_sha256`` digests the ids that end in it.
    ``saved_chars`` counts the characters of last turns that later members repeat.
    """
    everyone = conversations.where("conv is not null").select("conv").distinct()
    first, many = everyone.agg(F.min("conv"), F.count(F.lit(1))).first()
    rows = persist_result(prefixes(turns.where("conv is not null")), "conversation-prefixes")
    rows = persist_result(rows.withColumn("open", _maybe_shared(rows, repeated_cells(rows))), "screened-prefixes")
    own_end = F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(F.sha2(F.lit(""), 256))
    more = (~F.col("last")).cast("bigint")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    tails = rows.where("not open").select("conv", "depth", F.col("conv").alias("parent"), one, more, one, none, own_end)

    nodes = persist_result(rows.where("open").groupBy("x", "y").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("many"), F.first("depth").cast("bigint").alias("depth"), F.first("px").alias("px"), F.first("py").alias("py"),
        F.first("chars").alias("chars"), F.max("last").alias("last")), "trie-nodes")
    root = rows.sparkSession.createDataFrame([(0, 0, first, many, 0, None, None, 0)] if many else [], "x bigint, y bigint, conv bigint, many bigint, depth bigint, px bigint, py bigint, chars bigint")
    shared = nodes.where("many > 1").drop("last").unionByName(root)
    names = broadcast_known(shared.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv").alias("parent")))
    single = nodes.where("many = 1").join(names, ["px", "py"], "left").select(
        "conv", "depth", F.coalesce("parent", "conv").alias("parent"), one, more, one, none, own_end)

    below = nodes.groupBy("px", "py").agg(F.count(F.lit(1)).alias("children"), F.count_if(F.col("many") == 1).alias("single"))
    shared = (shared.join(names, ["px", "py"], "left").drop("px", "py")
              .join(below.withColumnsRenamed({"px": "x", "py": "y"}), ["x", "y"], "left")
              .withColumns({"children": F.coalesce("children", F.lit(0)), "saved": (F.col("many") - 1) * F.col("chars"),
                            "leaves": F.when(F.col("children").isNull(), 1).otherwise(F.col("single"))}))
    shared = _with_subtrees(persist_result(shared, "shared-nodes"))
    silent = everyone.join(turns.select("conv").distinct(), "conv", "left_anti").select(none.alias("x"), none.alias("y"), "conv")
    ended = rows.where("open and last").join(broadcast_known(shared.select("x", "y")), ["x", "y"], "left_semi").select("x", "y", "conv").union(silent)
    shared = shared.join(_ends(ended), ["x", "y"], "left").select(
        "conv", "depth", "parent", "many", "children", "leaves", "saved", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    return shared.union(single).union(tails).toDF(*NODE)
