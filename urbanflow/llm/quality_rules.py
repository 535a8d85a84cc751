"""Quality rules whose thresholds adapt to each language and source.

Fixed rules reject texts that no corpus wants: fewer than ``MIN_WORDS`` words,
or mostly repeated three-word windows.  The other limits are learned: quartiles
of each measure are read from mergeable quantile sketches, one per language and
source, and a text is rejected when it lies far above the upper quartile of its
group.  Small groups use the merged sketch of their language, or of all texts.

Words are runs of anything but ASCII white space.  A null text has no words, so
it fails the fixed rules.  Null languages and sources form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.sources.tables import persist_result

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rows that a group needs before its own quartiles are trusted.
MIN_GROUP = 200
#: Interquartile ranges above the upper quartile that a text may lie.
FENCE = 4.0
#: Least interquartile range that is assumed for each measure, in its own unit.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.05, "duplicate_line_share": 0.05, "repeated_share": 0.1,
            "word_length": 1.0}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
STATS = T.StructType([T.StructField(n, T.LongType()) for n in _COUNTS])
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_NO_CAPITALS = bytes(i for i in range(256) if i not in _CAPITALS)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    a = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    k = len(numbers)
    if k < 2_000_000:
        windows = (a[:-2] * k + a[1:-1]) * k + a[2:]
    else:
        pairs = np.unique(a[:-1] * k + a[1:], return_inverse=True)[1]
        windows = pairs[:-1] * k + a[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = count[place] > 1
    hit = np.zeros(len(a), dtype=bool)
    for shift in range(3):
        hit[shift:len(again) + shift] |= again
    return int(hit.sum())


def text_stats(text: bytes | None) -> tuple[int, ...]:
    """Word count, code points in words, symbols, repeated lines, repeated words and ASCII capitals."""
    words = (text or b"").split()
    if not words:
        return 0, 0, 0, 0, 0, 0
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), len(joined.decode("utf-8", "replace")), sum(joined.count(s) for s in _SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(joined.translate(None, _NO_CAPITALS)))


@F.arrow_udf(STATS)
def _stats(texts: pa.Array) -> pa.Array:
    columns = zip(*(text_stats(t.as_py()) for t in texts)) if len(texts) else [()] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNTS)


def _measures(s: Column) -> dict[str, Column]:
    words = F.greatest(s["n_words"], F.lit(1))
    chars = F.greatest(s["word_chars"], F.lit(1))
    return {
        "symbol_share": s["n_symbols"] / words,
        "capital_share": s["n_capitals"] / chars,
        "duplicate_line_share": s["n_dup_lines"] * F.lit(10.0) / words,
        "repeated_share": s["n_repeat_words"] / words,
        "word_length": s["word_chars"] / words,
    }


def _base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] * 100 > s["n_words"] * MAX_REPEATED_PERCENT)


def learn_limits(scored: DataFrame, lang: str, source: str, min_group: int = MIN_GROUP,
                 fence: float = FENCE) -> DataFrame:
    """One row per language and source with the highest allowed value of each measure.

    ``scored`` has the column ``_stats``.  Only texts that pass the fixed rules
    shape the limits.  Sketches are built per group and merged upwards, so the
    texts are read once and only sketches are shuffled.
    """
    measures = _measures(F.col("_stats"))
    groups = (scored.where(~_base_failed(F.col("_stats")))
              .groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
              .agg(F.count(F.lit(1)).alias("_n"),
                   *[F.kll_sketch_agg_double(c.cast("double")).alias(m) for m, c in measures.items()]))
    groups = persist_result(groups.withColumn("_all", F.lit(1)), "quality-sketches")

    def merged(by: str, prefix: str) -> DataFrame:
        return groups.groupBy(F.col(by).alias(f"{prefix}key")).agg(
            F.sum("_n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(m).alias(f"{prefix}{m}") for m in measures])

    wide = (groups.join(merged("_lang", "_l_"), F.col("_lang").eqNullSafe(F.col("_l_key")), "left")
            .join(merged("_all", "_a_"), F.col("_all") == F.col("_a_key"), "left"))
    limits = []
    for m, least in MEASURES.items():
        sketch = (F.when(F.col("_n") >= min_group, F.col(m))
                  .when(F.col("_l_n") >= min_group, F.col(f"_l_{m}")).otherwise(F.col(f"_a_{m}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + fence * F.greatest(high - low, F.lit(least))).alias(f"_max_{m}"))
    return wide.select("_lang", "_source", *limits)


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          min_group: int = MIN_GROUP, fence: float = FENCE) -> DataFrame:
    """``docs`` with ``_stats``, ``_base_failed`` and ``_kept``; no row is dropped.

    A group without a single text that passes the fixed rules has no limits and
    needs none.  Equal rows get equal verdicts.
    """
    scored = docs.withColumn("_stats", _stats(F.col(text).cast("binary")))
    limits = learn_limits(scored, lang, source, min_group, fence)
    within = F.lit(True)
    for m, c in _measures(F.col("_stats")).items():
        within = within & (c <= F.coalesce(F.col(f"_max_{m}"), F.lit(float("inf"))))
    joined = scored.join(limits, scored[lang].eqNullSafe(limits["_lang"]) & scored[source].eqNullSafe(limits["_source"]),
                         "left")
    return (joined.withColumn("_base_failed", _base_failed(F.col("_stats")))
            .withColumn("_kept", ~F.col("_base_failed") & within)
            .select(*[docs[c] for c in docs.columns], "_stats", "_base_failed", "_kept"))


def keep_good(docs: DataFrame, **columns) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    return judge(docs, **columns).where("_kept").select(*docs.columns)
