"""Exact near-duplicate join in the metric space of Jaccard distances.

A text is the set of its distinct five-word shingles, and two texts are linked
when they share at least three quarters of their joint shingles, that is at a
distance of at most ``RADIUS``.  Texts with equal sets are one point.

* Regions: linked texts share one of the first shingles of each under any common
  order, so every such shingle opens a region, and each region has one of its
  texts as pivot.
* Pivots: every text of a region is compared with its pivot.  Texts linked to
  the same pivot are in one group and need no comparison with each other; nor do
  texts that links to several pivots have already brought together.
* Windows: what remains of a region is the texts that are not linked to the
  pivot, with copies of the linked ones that the triangle inequality allows near
  them.  Small remainders are compared directly, large ones again.
* Recursion: a large remainder mostly shares a common passage, not whole texts.
  Its texts get new regions with the shingles of large regions put last in the
  order.  The few texts that stay together are compared with those of similar size,
  block by block.

Shingle counts over hashed parts of a set give a lower bound of the distance
and spare most comparisons of full sets.  No link is lost and no group is cut.

Words are lower-cased (A-Z only) runs of anything but ASCII white space.  Texts
of one to four words are one shingle; texts without words, null or not, are
linked with nothing.  Rows without an id join no group and keep none; rows that
repeat an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.sizes import broadcast_known, small_batches
from urbanflow.sources.tables import LatestTable, persist_result

SHINGLE = 5
RADIUS = 0.25
#: Texts of a region that are compared directly.
LEAF = 64
#: Times that large remainders get new regions before they are compared in blocks.
NEW_ORDERS = 3
#: Shingles of large regions that a new order puts last; those of the largest regions come first.
MAX_COMMON = 1_000_000

#: Texts whose sketches and leading shingles a task holds at once.
TEXTS_AT_ONCE = 256

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - SHINGLE + 1
    s = sum(h[i:i + n] * _ODD[i] for i in range(SHINGLE))
    s = (s ^ (s >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(s ^ (s >> np.uint64(32)))


def leading(s: np.ndarray, common: np.ndarray | None = None) -> np.ndarray:
    """So many first shingles that a linked text must share one; those in ``common`` are last in the order."""
    many = len(s) - (3 * len(s) + 3) // 4 + 1
    if common is not None and len(common):
        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
        late = common[at] == s
        s = np.concatenate([s[~late], s[late]])
    return s[:many]


def sketch(s: np.ndarray) -> bytes:
    """Shingle counts over about as many hashed parts as there are shingles, at most 2048."""
    parts = 1 << min(max(len(s) // 2, 8).bit_length(), 11)
    return np.minimum(np.bincount((s & np.uint64(parts - 1)).astype(np.int64), minlength=parts), 255).astype(np.uint8).tobytes()


def least_distance(n: int, a: bytes, m: int, b: bytes) -> float:
    """Lower bound of the distance of two sets of ``n`` and ``m`` shingles."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    parts = min(len(x), len(y))
    apart = max(abs(n - m), int(np.abs(x.reshape(-1, parts).sum(0) - y.reshape(-1, parts).sum(0)).sum()))
    return 2 * apart / (n + m + apart)


def distance(a: bytes, b: bytes) -> float:
    """Jaccard distance of two packed sorted sets."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 1 - shared / (len(both) - shared)


def _points(docs: DataFrame) -> DataFrame:
    """Per row: ``id``, set size ``n``, ``digest`` of the set, ``sketch`` and ``leading`` shingles."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary()),
                        ("leading", pa.list_(pa.int64()))])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for i, text in zip(part.column(0).to_pylist(), part.column(1)):
                    s = shingles(text.as_py())
                    rows.append((i, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), sketch(s), leading(s).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.mapInArrow(profile, "id bigint, n bigint, digest binary, sketch binary, leading array<bigint>")


def _new_leading(docs: DataFrame, ids: DataFrame, common: np.ndarray) -> DataFrame:
    """Leading shingles of the texts with the given ids, ``common`` ones last."""
    late = docs.sparkSession.sparkContext.broadcast(common)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = pa.array([leading(shingles(t.as_py()), late.value).view(np.int64) for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), first], ["id", "leading"])

    return docs.join(broadcast_known(ids), "id", "left_semi").mapInArrow(again, "id bigint, leading array<bigint>")


def _measure(function, *columns: str):
    """A column with ``function`` of each row's values."""
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array([function(*(v.as_py() for v in row)) for row in zip(*arrays)], pa.float64())

    return F.arrow_udf(apply, T.DoubleType())(*columns)


@F.arrow_udf(T.DoubleType())
def _text_distance(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    """Jaccard distance of two texts; a second text that stays the same is cut into shingles once."""
    found, known, packed = [], None, b""
    for first, second in zip(firsts, seconds):
        text = second.as_py()
        if text != known:
            known, packed = text, shingles(text).tobytes()
        found.append(distance(shingles(first.as_py()).tobytes(), packed))
    return pa.array(found, pa.float64())


def _exact(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a``, ``b`` and their ``distance`` for the given pairs.

    Full sets are larger than their texts and do not compress, so texts move to the
    pairs and become sets only where they are compared.  Texts in no pair stay where they are.
    """
    ids = persist_result(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-texts")
    texts = docs.join(broadcast_known(ids), "id", "left_semi")
    first, second = (texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")) for side in ("a", "b"))
    joined = pairs.join(first, "a").join(second, "b")
    return persist_result(joined.select("a", "b", _text_distance("a_text", "b_text").alias("distance")), "distances")


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each small region whose lower bounds allow a link; one of them is not linked to the pivot."""
    for batch in batches:
        found = set()
        for members in batch.column(0):
            region = sorted(members.as_py(), key=lambda p: p["n"])
            ids, n, far, linked, component = (np.array([p[c] for p in region]) for c in ("id", "n", "far", "linked", "component"))
            until = np.searchsorted(3 * n, 4 * n, side="right")
            parts, start, counts = 0, 0, None
            for k, p in enumerate(region):
                q = np.arange(k + 1, until[k])
                q = q[(component[q] != component[k]) & ~(linked[q] & linked[k])
                      & ~(linked[k] & (far[q] > far[k] + RADIUS)) & ~(linked[q] & (far[k] > far[q] + RADIUS))]
                if not len(q):
                    continue
                if len(p["sketch"]) != parts:  # larger sets have as many parts or more
                    parts, start = len(p["sketch"]), k
                    counts = np.stack([np.frombuffer(r["sketch"], np.uint8).reshape(-1, parts).sum(0, dtype=np.int32) for r in region[k:]])
                apart = np.maximum(np.abs(counts[q - start] - counts[k - start]).sum(1), n[q] - n[k])
                near = ids[q[2 * apart <= RADIUS * (n[q] + n[k] + apart)]].tolist()
                found.update((min(p["id"], other), max(p["id"], other)) for other in near)
        columns = list(zip(*sorted(found))) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _by_size(texts: DataFrame) -> DataFrame:
    """Regions of texts with similar set sizes; linked texts share one, as neither is a quarter smaller.

    Each text also visits the region of the next larger sizes; visitors count as
    linked there, since they meet each other in their own region.
    """
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3)))
    rows = (texts.withColumn("region", F.explode(F.array(step, step + 1))).withColumn("linked", F.col("region") > step))
    return (rows.join(rows.groupBy("region").agg(F.count(F.lit(1)).alias("many")), "region")
            .withColumn("far", F.lit(0.0)))


def _near(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` within regions that may be linked; blocks of at most about ``LEAF`` texts meet in turn."""
    parts = F.ceil(F.col("many") / LEAF).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    meets = F.filter(F.sequence(F.lit(0), parts - 1), lambda other: (parts == 1) | (other != part))
    blocks = (members.select("region", "id", "n", "sketch", "far", "linked", "component", part.alias("part"), F.explode(meets).alias("other"))
              .groupBy("region", F.least("part", "other"), F.greatest("part", "other"))
              .agg(F.collect_list(F.struct("id", "n", "sketch", "far", "linked", "component")).alias("members")))
    return blocks.select("members").mapInArrow(_near_pairs, "a bigint, b bigint")


def _one_of_equal(members: DataFrame) -> DataFrame:
    """One region for each distinct set of members: ``region``, ``many`` members and their least id as ``pivot``."""
    return (members.groupBy("region").agg(F.count(F.lit(1)).alias("many"), F.min("id").alias("pivot"),
                                          F.bit_xor(F.xxhash64("id")).alias("same"))
            .where("many > 1").groupBy("many", "pivot", "same").agg(F.min("region").alias("region")).drop("same"))


def _links(docs: DataFrame, points: DataFrame) -> DataFrame:
    """Enough links ``a``, ``b`` between different sets to connect every group.

    ``docs`` has ``id`` and ``text``; ``points`` has one row for each distinct set.
    """
    spark = docs.sparkSession
    sketches = points.select("id", "n", "sketch")
    found = spark.createDataFrame([], "a bigint, b bigint")
    rows = points.select("id", F.explode("leading").alias("region"))
    common, turn = np.empty(0, dtype=np.uint64), 0
    kept_members, kept_stars = LatestTable("region-members"), LatestTable("pivot-distances")
    while True:
        regions = persist_result(_one_of_equal(rows), "regions")
        members = kept_members.write(rows.join(broadcast_known(regions), "region"))
        stars = members.where("id != pivot").select("id", "pivot").distinct()
        stars = (stars.join(sketches, "id").join(sketches.select(F.col("id").alias("pivot"), F.col("n").alias("p_n"), F.col("sketch").alias("p_sketch")), "pivot")
                 .select("id", "pivot", _measure(least_distance, "n", "sketch", "p_n", "p_sketch").alias("least")))
        stars = kept_stars.write(stars)
        exact = _exact(docs, stars.where(F.col("least") <= RADIUS).select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        found = found.union(exact.where(F.col("distance") <= RADIUS).select("a", "b"))

        far = stars.join(exact.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "distance"), ["id", "pivot"], "left").select(
            "id", "pivot", F.coalesce("distance", "least").alias("far"), F.coalesce(F.col("distance") <= RADIUS, F.lit(False)).alias("linked"))
        groups = components(persist_result(found.distinct(), "links"))
        rest = (members.where("id != pivot").join(far, ["id", "pivot"]).drop("many").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
        nearest = (rest.groupBy("region").agg(F.min(F.when(~F.col("linked"), F.col("far"))).alias("nearest"),
                                              (F.min("component") != F.max("component")).alias("open")).where("open").drop("open"))
        rest = rest.join(nearest, "region").where(~F.col("linked") | (F.col("far") >= F.col("nearest") - RADIUS)).drop("pivot", "nearest")
        rest = persist_result(rest, "region-rests")
        kept_members.remove()
        kept_stars.remove()
        kept = persist_result(_one_of_equal(rest).drop("pivot"), "rest-regions")
        rest = rest.join(broadcast_known(kept), "region")

        near = _near(rest.where(F.col("many") <= LEAF).join(sketches, "id"))
        large = rest.where(F.col("many") > LEAF)
        done = large.isEmpty()
        if not done and turn == NEW_ORDERS:
            near, done = near.union(_near(_by_size(large.select("id", "component").distinct().join(sketches, "id")))), True
        pairs = persist_result(near.distinct(), "near-pairs")
        found = found.union(_exact(docs, pairs).where(F.col("distance") <= RADIUS).select("a", "b"))
        if done:
            return found.distinct()
        turn += 1
        often = (rows.groupBy("region").agg(F.count(F.lit(1)).alias("many")).where(F.col("many") > LEAF)
                 .orderBy(F.desc("many"), "region").limit(MAX_COMMON).select("region").toPandas()["region"].to_numpy(np.int64))
        common = np.union1d(common, often.view(np.uint64))
        again = persist_result(large.select("id").distinct(), "texts-of-large-regions")
        rows = persist_result(_new_leading(docs, again, common), "new-leading").select("id", F.explode("leading").alias("region"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the least id ``component`` that it reaches, for every id in ``edges`` (``a``, ``b``).

    Each round hangs every node below its least neighbour and goes on with the
    links between the nodes above, until none is left.
    """
    above = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = persist_result(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("up")), "components")
        above.append(up)
        edges = (edges.join(up.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
                 .join(up.select(F.col("id").alias("b"), F.col("up").alias("y")), "b").where("x != y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        edges = persist_result(edges, "component-links")
    if not above:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    result = above[0].withColumnRenamed("up", "component")
    for up in above[1:]:
        result = result.join(up.select(F.col("id").alias("component"), "up"), "component", "left").select(
            "id", F.coalesce("up", "component").alias("component"))
    return result


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, set size ``n``, ``component`` and the number of rows with an equal set, ``copies``."""
    plain = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    with small_batches(docs.sparkSession):
        points = persist_result(_points(plain), "points")
        sets = persist_result(points.where("n > 0 and id is not null").groupBy("digest")
                              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
        firsts = sets.select(F.col("first").alias("id"), "digest")
        one_each = points.join(firsts, ["id", "digest"], "left_semi").dropDuplicates(["id"])
        groups = persist_result(components(_links(plain, one_each)), "groups")
    found = sets.join(groups, sets["first"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "first").alias("component"), "copies")
    alone = F.when(F.col("n") == 0, F.col("id"))
    return points.select("id", "n", "digest").join(found, "digest", "left").select(
        "id", "n", F.when(F.col("id").isNotNull(), F.coalesce(alone, "component")).alias("component"),
        F.coalesce("copies", F.lit(1)).alias("copies"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the least id of each group only; rows without an id stay."""
    groups = near_duplicate_groups(docs, doc_id, text)
    gone = persist_result(groups.where("component != id").select(F.col("id").alias("_gone")).distinct(), "near-duplicates")
    return docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")
