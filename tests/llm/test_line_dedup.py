from pyspark.sql import functions as F

from urbanflow.llm import line_dedup


def cleaned(rows, max_ratio, min_pages):
    """Page by page: drop lines on more than ``max_ratio`` of a site's distinct texts."""
    out = []
    for site, text in rows:
        pages = {t for s, t in rows if s == site and t is not None}
        def common(x):
            n = sum(x.strip(" ") in {y.strip(" ") for y in p.split("\n")} for p in pages)
            return n >= min_pages and n > max_ratio * len(pages)
        out.append((site, None if text is None else "\n".join(x for x in text.split("\n") if not x.strip(" ") or not common(x))))
    return out


def test_matches_page_by_page_count(spark, rng):
    rows = [(rng.choice(["a", "b", None]), "\n".join(rng.choice(["menu", " menu", "", "home ", f"line {i}", f"text {i % 9}"])
                                                     for _ in range(rng.randint(1, 6)))) for i in range(120)]
    rows += [("a", None), ("c", ""), ("c", "menu"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "source string, text string, _n int")
    got = line_dedup.drop_boilerplate(docs, F.col("source"), max_ratio=0.2, min_pages=3)
    assert got.columns == ["source", "text", "_n", "_dropped_lines"]
    assert [(r.source, r.text) for r in got.orderBy("_n").collect()] == cleaned(rows, 0.2, 3)


def test_a_copied_page_keeps_its_text(spark):
    docs = spark.createDataFrame([("a", "one\ntwo")] * 50 + [("a", f"page {i}") for i in range(60)], "source string, text string")
    assert line_dedup.drop_boilerplate(docs, F.col("source")).where("_dropped_lines > 0").count() == 0


def test_empty_table(small_documents):
    assert line_dedup.drop_boilerplate(small_documents.limit(0), F.col("source")).count() == 0
