import re

import numpy as np
import pyarrow as pa

from urbanflow.llm import jaccard_join, sizes
from urbanflow.sources import tables


def grouped(texts):
    """Set sizes and groups from comparing all pairs of shingle sets."""
    sets = []
    for t in texts:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(ws[i:i + 5]) for i in range(max(len(ws) - 4, 1))} if ws else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_match_comparing_all_pairs(spark, rng, monkeypatch):
    # So that few texts already need a new order and blocks.
    monkeypatch.setattr(jaccard_join, "LEAF", 8)
    monkeypatch.setattr(jaccard_join, "NEW_ORDERS", 1)

    def prose(n):
        return [rng.choice("abcdefghijklmnop") + rng.choice("aeiou") for _ in range(n)]

    shared, texts = prose(60), [None, "", "  \n", "One", "one", "a b c", "A B\tC", "a b c d"]
    for _ in range(12):
        base = prose(rng.choice([5, 6, 20, 60, 200]))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [" ".join(shared + prose(rng.randint(5, 60))) for _ in range(40)]
    texts += [" ".join(shared[:50] + [str(i)]) for i in range(20)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, digest int").repartition(3)
    got = {r.id: (r.n, r.component) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    expected = grouped(texts)
    assert [got[i] for i in range(len(texts))] == expected
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in expected})


def test_components_of_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 140), (120, 140)], "a bigint, b bigint")
    assert {(r.id, r.component) for r in jaccard_join.components(chain).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (120, 100), (140, 100)}


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "x"), (7, None)], "doc_id bigint, text string")
    got = sorted((r.id or 0, r.component or 0) for r in jaccard_join.near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 0), (3, 3), (3, 3), (7, 7)]
    assert jaccard_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_comparison_by_size_loses_no_link(spark, rng):
    """Made-up sets around two common cores: every pair within the radius is among the pairs to measure."""
    cores = [[rng.getrandbits(64) for _ in range(many)] for many in (40, 300)]
    sets = []
    for i in range(240):
        core = cores[i % 2]
        kept = core[:rng.randint(len(core) // 2, len(core))]
        sets.append(np.unique(np.array(kept + [rng.getrandbits(64) for _ in range(rng.randint(0, len(core) // 3))], dtype=np.uint64)))
    rows = [(i, i, len(s), bytearray(jaccard_join.sketch(s))) for i, s in enumerate(sets)]
    texts = spark.createDataFrame(rows, "id bigint, component bigint, n bigint, sketch binary")
    found = {(r["a"], r["b"]) for r in jaccard_join._near(jaccard_join._by_size(texts)).collect()}
    linked = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))
              if jaccard_join.distance(sets[i].tobytes(), sets[j].tobytes()) <= jaccard_join.RADIUS}
    assert linked and linked <= found
    assert len(found) < 3 * len(linked)


def test_exact_distances_move_no_full_sets(spark, monkeypatch):
    """Sets are larger than their texts, so neither a shuffle nor a stored table holds them."""
    texts = [(1, "a b c d e f g h"), (2, "A b c d e f g h i"), (3, "x y"), (3, "x y"), (4, None)]
    docs = spark.createDataFrame(texts, "id bigint, text string").selectExpr("id", "cast(text as binary) as text")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a bigint, b bigint")
    written = []

    def write(df, path, **options):
        written.append(df)
        return df

    monkeypatch.setattr(tables, "write_table", write)
    found = {(r.a, r.b, round(r.distance, 6)) for r in jaccard_join._exact(docs, pairs).collect()}
    assert found == {(1, 2, 0.2), (1, 3, 1.0), (2, 3, 1.0)}
    assert [df.columns for df in written] == [["id"], ["a", "b", "distance"]]
    plan = written[1]._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert all("Python" not in line for line in plan[2:])  # sets are made after the last join


def test_python_gets_few_texts_at_once(spark, monkeypatch):
    setting, write, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", jaccard_join.persist_result, []
    before = spark.conf.get(setting)

    def watched(df, name):
        seen.append(int(spark.conf.get(setting)))
        return write(df, name)

    monkeypatch.setattr(jaccard_join, "persist_result", watched)
    docs = spark.createDataFrame([(i, f"one two three four five six {i % 2}") for i in range(6)], "doc_id bigint, text string")
    assert {r.component for r in jaccard_join.near_duplicate_groups(docs).collect()} == {0, 1}
    assert seen and max(seen) <= sizes.BATCH_ROWS and spark.conf.get(setting) == before

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    with sizes.small_batches(spark, 4):
        assert sorted(r.rows for r in spark.range(0, 10, 1, 1).mapInArrow(count, "rows bigint").collect()) == [2, 4, 4]
