"""Removal of benchmark passages from training texts.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with fewer
words is one window.  A document word inside any occurrence of a window is hit,
and a document is contaminated when at least a twentieth of its words are hit.

Texts are lower-cased (A-Z only) and cut into words of letters, digits and
non-ASCII characters.  The search has two steps:

1. Each text is cut into consecutive blocks of half a window.  Wherever a window
   occurs, it covers a whole block, so a text without a block among the n-grams
   of the windows has no hit.  Only block hashes meet the broadcast set.
2. The few texts left are compared word for word with the windows themselves.

A null text has no words and no hits; so has a null item.  Rows are identified
by their id and text, so null and repeated ids are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.sizes import broadcast_known
from urbanflow.sources.tables import persist_result

WINDOW = 13
#: A document is contaminated when this many times its hit words reach its words.
HIT_FACTOR = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, lower-cased; empty for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(plain, _BREAKS, -1), lambda w: w != "")


def _grams(ws: Column, size: int) -> Column:
    """Starts, length and texts of all ``size``-grams of ``ws``."""
    starts = F.when(F.size(ws) >= size, F.sequence(F.lit(0), F.size(ws) - size))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("len"), F.array_join(F.slice(ws, i + 1, size), " ").alias("gram")))


def _gram_hashes(ws: Column, size: int, step: int) -> Column:
    """Hashes of the ``size``-grams of ``ws`` at every ``step``-th word."""
    starts = F.when(F.size(ws) >= size, F.sequence(F.lit(0), F.size(ws) - size, F.lit(step)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i + 1, size)))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark items: ``item``, ``len``, ``gram``."""
    ws = items.select(F.col(item_id).alias("item"), words(F.col(text)).alias("ws")).where(F.size("ws") > 0)
    size = F.least(F.size("ws"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("ws") - size)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(F.col("ws"), i + 1, size), " "))
    return ws.select("item", size.alias("len"), F.explode(grams).alias("gram")).distinct()


def find_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
              item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents that hold a benchmark window.

    Columns: ``doc``, ``text_key`` (a hash of the text), ``spans`` (starts and
    lengths of the occurrences, in words) and ``items`` (ids whose windows occur).
    """
    windows = persist_result(item_windows(items, item_id, item_text, window), "benchmark-windows")
    lengths = [r["len"] for r in windows.select("len").distinct().orderBy("len").collect()]
    rows = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("body"))
    schema = "doc: bigint, text_key: bigint"
    if not lengths:
        return docs.sparkSession.createDataFrame([], f"{schema}, spans: array<struct<at:int,len:int>>, items: array<bigint>")

    blocks, keys = [], None
    for size in lengths:
        block = (size + 1) // 2
        blocks.append(_gram_hashes(F.col("ws"), block, size - block + 1))
        parts = windows.where(F.col("len") == size).select(
            F.explode(_gram_hashes(F.split("gram", " "), block, 1)).alias("key"))
        keys = parts if keys is None else keys.union(parts)
    keys = persist_result(keys.distinct(), "benchmark-blocks")
    found = F.flatten(F.filter(F.array(*blocks), lambda x: x.isNotNull()))
    suspects = (rows.withColumn("ws", words(F.col("body")))
                .select("doc", "text_key", F.explode(found).alias("key"))
                .join(broadcast_known(keys), "key", "left_semi")
                .groupBy("doc", "text_key").agg(F.count(F.lit(1)).alias("_blocks")).drop("_blocks"))
    suspects = persist_result(suspects, "suspect-texts").select(F.col("doc").alias("s_doc"), F.col("text_key").alias("s_key"))

    near = (rows.join(suspects, rows["doc"].eqNullSafe(F.col("s_doc")) & (rows["text_key"] == F.col("s_key")), "left_semi")
            .withColumn("ws", words(F.col("body"))).drop("body"))
    grams = F.flatten(F.filter(F.array(*[_grams(F.col("ws"), size) for size in lengths]), lambda x: x.isNotNull()))
    return (near.select("doc", "text_key", F.inline(grams))
            .join(broadcast_known(windows), ["len", "gram"])
            .groupBy("doc", "text_key")
            .agg(F.collect_set(F.struct("at", "len")).alias("spans"), F.collect_set("item").alias("items")))


def _covered(spans: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["len"] - 1)))))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: ``doc``, ``text_key``, ``n_words``, ``n_hit``, ``items``, ``contaminated``."""
    hits = find_hits(docs, items, doc_id, text, **options).select(
        F.col("doc").alias("h_doc"), F.col("text_key").alias("h_key"), _covered(F.col("spans")).alias("n_hit"), "items")
    hits = persist_result(hits, "benchmark-hits")
    counts = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(F.col(text)).alias("text_key"),
                         F.size(words(F.col(text))).cast("bigint").alias("n_words"))
    joined = counts.join(hits, counts["doc"].eqNullSafe(F.col("h_doc")) & (counts["text_key"] == F.col("h_key")), "left")
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint")
    return joined.select("doc", "text_key", "n_words", n_hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
                         ((n_hit > 0) & (n_hit * HIT_FACTOR >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    hits = find_hits(docs, items, doc_id, text, **options).select("doc", "text_key", _covered(F.col("spans")).alias("n_hit"))
    hits = persist_result(hits, "benchmark-hits")
    same = docs[doc_id].eqNullSafe(hits["doc"]) & (F.xxhash64(docs[text]) == hits["text_key"])
    return docs.join(hits, same & (hits["n_hit"] * HIT_FACTOR >= F.size(words(docs[text]))), "left_anti")


def remove_spans(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word cut out; texts with a hit come back as lower-cased words."""
    hits = find_hits(docs, items, doc_id, text, **options).select("doc", "text_key", F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["at"], s["at"] + s["len"] - 1))).alias("_hit_words"))
    hits = persist_result(hits, "benchmark-spans")
    same = docs[doc_id].eqNullSafe(hits["doc"]) & (F.xxhash64(docs[text]) == hits["text_key"])
    left = F.filter(words(docs[text]), lambda w, i: ~F.array_contains(F.col("_hit_words"), i))
    cleaned = F.when(F.col("_hit_words").isNull(), docs[text]).otherwise(F.array_join(left, " "))
    return docs.join(hits, same, "left").select(*[cleaned.alias(text) if c == text else docs[c] for c in docs.columns])
