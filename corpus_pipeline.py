"""Cleaning and packing of the documents table, stage by stage.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a lost executor repeats no earlier stage.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import decontaminate, jaccard_join, line_dedup, packing, quality_rules
from urbanflow.sources.tables import persist_result, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_boilerplate(docs, F.col("source")).drop("_dropped_lines")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate join", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_result(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
