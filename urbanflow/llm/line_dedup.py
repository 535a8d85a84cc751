"""Removal of boilerplate lines by how common they are within their own site.

A line is boilerplate when the pages of its site that contain it make up more
than ``max_ratio`` of the site's pages.  Equal copies of a page count as one
page, so that copying a page does not turn its text into boilerplate.

The lines of a site that exceed the ratio number at most (lines per page) /
``max_ratio``; they travel as one small array per site, and texts are only
filtered, never taken apart and put together again by a shuffle.

Lines are split at line feeds and compared without outer white space.  Blank
lines stay.  A null text stays null.  Pages without a site form one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.sources.tables import persist_result

MAX_RATIO = 0.02
MIN_PAGES = 5


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: Column, text: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site the keys of its boilerplate lines: ``_site``, ``_lines`` array<bigint>.

    A line needs ``min_pages`` pages as well, so that small sites keep theirs.
    """
    lines = F.filter(F.split(F.col(text), "\n", -1), lambda x: F.trim(x) != "")
    pages = (docs.where(F.col(text).isNotNull())
             .select(site.alias("_site"), F.xxhash64(F.col(text)).alias("_page"),
                     F.array_distinct(F.transform(lines, _key)).alias("_lines"))
             .groupBy("_site", "_page").agg(F.first("_lines").alias("_lines")))
    totals = pages.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages"))
    counts = (pages.select("_site", F.explode("_lines").alias("_line"))
              .groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_pages))
    return (counts.join(totals, counts["_site"].eqNullSafe(totals["_site"]))
            .where(F.col("_n") > max_ratio * F.col("_pages"))
            .groupBy(counts["_site"]).agg(F.collect_list("_line").alias("_lines")))


def drop_boilerplate(docs: DataFrame, site: Column, text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text`` and ``_dropped_lines`` bigint added.

    The found lines are written first: their table is small, and Spark then
    sees its size and joins it without moving the texts.
    """
    found = persist_result(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("_site").alias("_found_site"), F.col("_lines").alias("_found"))
    joined = docs.join(found, site.eqNullSafe(F.col("_found_site")), "left")
    lines = F.split(F.col(text), "\n", -1)
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("_found"), _key(x)))
    dropped = F.when(F.col("_found").isNull() | F.col(text).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size("_kept_lines"))
    return (joined.withColumn("_kept_lines", F.when(F.col("_found").isNotNull(), kept))
            .withColumn("_dropped_lines", dropped.cast("bigint"))
            .withColumn(text, F.when(F.col("_dropped_lines") > 0, F.array_join("_kept_lines", "\n")).otherwise(F.col(text)))
            .select(*docs.columns, "_dropped_lines"))
