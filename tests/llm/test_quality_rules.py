import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from urbanflow.llm import quality_rules


def counted(text):
    """The measures of one text, computed word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0,
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def test_counts_match_a_word_by_word_count(odd_documents):
    rows = quality_rules.judge(odd_documents).select("text", "_stats.*", "_base_failed", "_kept").collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == counted(r.text)
        assert r._base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r._base_failed and r._kept)


def test_repeated_windows_of_short_and_overlapping_texts():
    for text in ("", "a a a", "a a a a", "a b a b a", "a b c x a b c", "é b é b é b"):
        assert quality_rules.repeated_words(text.encode().split()) == counted(text)[4]


def test_limits_adapt_to_the_group(spark, rng):
    # Made-up texts: one source writes many symbols by habit, the other none.
    def text(symbols):
        return " ".join(rng.choice("abcdefgh") * rng.randint(2, 9) + str(rng.random())[2:6] + "#" * (i < symbols) for i in range(80))

    rows = [(i, text(20), "en", "code", 7) for i in range(250)] + [(1000 + i, text(0), "en", "news", 7) for i in range(250)]
    rows += [(5000, text(20), "en", "news", 7), (5001, text(20), "en", "code", 7), (5002, None, None, None, None), (5003, text(0), None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")
    kept = quality_rules.keep_good(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert 5000 not in ids and 5001 in ids and 5002 not in ids and 5003 in ids
    assert len(ids) == 502


def test_empty_table(small_documents):
    assert quality_rules.keep_good(small_documents.limit(0)).count() == 0


def test_texts_of_a_batch_are_copied_one_at_a_time():
    texts = pa.array([b"some words " * 2000] * 400)
    tracemalloc.start()
    try:
        found = quality_rules._stats.func(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 400 and found[0]["n_words"].as_py() == 4000
    assert peak < texts.nbytes / 2
