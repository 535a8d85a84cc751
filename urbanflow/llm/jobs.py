"""The corpus operators applied to the tables of one folder.

Each job takes ``(spark, root)``, reads whole tables and returns one row per
document, page, conversation or piece, with integer ids and short digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import chat, decontaminate, jaccard_join, language_model, line_dedup, main_text, packing, piece_codec, quality_classifier, quality_rules, simplex_clusters, toxicity
from urbanflow.sources.tables import read_table


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the adaptive quality rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    s = F.col("_stats")
    return quality_rules.judge(docs).select(
        "doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        s["n_dup_lines"].alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the boilerplate lines of its source."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs, F.col("source")).select(
        "doc_id", "source", "text", F.col("_dropped_lines").alias("dropped_lines"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs, items = (read_table(spark, root, t) for t in ("documents", "benchmark"))
    found = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return decontaminate.contamination(docs, items).select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, root, "documents"), keep_ids=False)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicate texts that every document belongs to."""
    groups = jaccard_join.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), "copies")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a text is toxic, from a chain that first judges whether it is unusable at all."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("unusable"), "toxic")
    return toxicity.score_toxicity(docs, labels, ["unusable", "toxic"]).select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("score"), F.col("unusable").alias("unusable_score"))


def maximal_chats(spark: SparkSession, root: str) -> DataFrame:
    """Rendered conversations, each logged one only in its longest form."""
    return chat.render(read_table(spark, root, "conversations"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality for every document; a quarter of the ids is held out from fitting."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality_classifier.score_quality(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_text.extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the attention model and a word-count baseline; a seventh of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of k-means, with squared distances and a digest of its centroid."""
    found = simplex_clusters.cluster_vectors(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text that they decode to."""
    ids = piece_codec.encode_texts(read_table(spark, root, "documents"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(piece_codec.decode_ids(F.col("ids")), 256).alias("decoded_sha256"))
