import re

from pyspark.sql import functions as F

from urbanflow.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(text, items):
    """Hit words and item ids, found by sliding every window over the text."""
    ws, hit, found = words(text), set(), set()
    for item, passage in items:
        ps = words(passage)
        n = min(13, len(ps))
        windows = {tuple(ps[i:i + n]) for i in range(len(ps) - n + 1)} if n else set()
        for i in range(len(ws) - n + 1 if n else 0):
            if tuple(ws[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(ws), len(hit), sorted(found)


def test_matches_sliding_windows(spark, rng):
    def prose(n):
        return " ".join(rng.choice(["La", "mer", "été", "x1", "sun,", "big-red", "WE", "go"]) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([40, 20, 13, 14, 12, 7, 5, 40])] + [(8, "Zebra"), (9, None), (10, "..."), (11, "zebra")]
    texts = [prose(rng.randint(0, 60)) for _ in range(60)]
    for i, (_, passage) in enumerate(items):
        if passage:
            texts += [f"{prose(i)} {passage.upper()} {prose(90)}", f"{passage} {prose(3)} {' '.join(passage.split()[2:])}"]
    texts += [None, "", texts[70], texts[70], "zebra", " ".join(items[0][1].split()[:12])]
    rows = [(None if i % 17 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc, r.text_key): r for r in decontaminate.contamination(docs, bench).collect()}
    keys = docs.select("doc_id", F.xxhash64("text").alias("k"), "text", "n_hit").collect()
    clean = set()
    for row in keys:
        r, (n, hit, found) = got[(row.doc_id, row.k)], searched(row.text, items)
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (n, hit, found), row
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        if not r.contaminated:
            clean.add(row.n_hit)
    left = decontaminate.drop_contaminated(docs, bench)
    assert left.columns == docs.columns and {r.n_hit for r in left.collect()} == clean
    for r in decontaminate.remove_spans(docs, bench).where("text is not null").limit(40).collect():
        original = next(t for _, t, i in rows if i == r.n_hit)
        assert len(words(r.text)) == searched(original, items)[0] - searched(original, items)[1]


def test_no_items_or_no_documents(spark, small_documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.drop_contaminated(small_documents, none).count() == small_documents.count()
    some = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert decontaminate.contamination(small_documents.limit(0), some).count() == 0
