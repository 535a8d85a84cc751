import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from urbanflow.llm import language_model
from urbanflow.llm.subwords import encoder


def test_model_is_a_distribution_and_windows_do_not_matter():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 28, n) for n in (0, 1, 15, 16, 17, 40, 100)]
    counts = np.bincount(np.concatenate(texts), minlength=30).astype(float)
    model = language_model.AttentionModel(counts)
    pairs, times = np.unique(np.concatenate([t[:-1] * 30 + t[1:] for t in texts if len(t)]), return_counts=True)
    model.add_pairs(pairs, times, counts)
    model.fit(texts, rounds=3, epochs=1)
    tables = model.tables()
    whole = model.score(texts, tables)
    assert np.allclose(whole, [model.score([t], tables)[0] for t in texts], rtol=1e-4)
    # The probabilities of all continuations of a text, the end included, sum to one.
    for t in (texts[0], texts[3]):
        each = model.score([np.append(t, i) for i in range(30)], tables)
        ended = np.array([model.score([np.append(t, i)], tables)[0] for i in range(2)])
        assert np.allclose(each[:2], ended, rtol=1e-4)
        x, _ = model.windows([t])
        gates = model.mixture(x, model.attend(x, tables)[1])
        assert np.allclose((gates @ model.experts.T).sum(-1), 1, atol=1e-3)


def test_gradients_are_exact_and_only_for_ids_that_are_met():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 12, n) for n in (0, 3, 16, 50)]
    model = language_model.AttentionModel(np.bincount(np.concatenate(texts), minlength=4000).astype(float))
    for name in ("embed", "query", "key", "value", "seen"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    x, y = model.windows(texts)
    ids, place = np.unique(x, return_inverse=True)
    changes = model.gradients(x, y, ids, place.reshape(x.shape))
    assert changes["embed"].shape == (len(ids), language_model.WIDTH) and len(ids) < 20

    def gain() -> float:
        gates = model.mixture(x, model.attend(x, model.tables())[1])
        return np.log((gates * model.experts[y]).sum(-1))[y >= 0].mean()

    for name, change in changes.items():
        rows, values = ids[ids < model.size] if name == "embed" else slice(None), getattr(model, name)
        way = rng.normal(size=values[rows].shape)
        before = values.copy()
        values[rows] += 1e-4 * way
        more = gain()
        values[...] = before
        values[rows] -= 1e-4 * way
        slope = (more - gain()) / 2e-4
        values[...] = before
        assert np.isclose((change[:len(way)] * way).sum(), slope, rtol=1e-3, atol=1e-6), name


def test_texts_are_encoded_once(spark):
    texts = spark.createDataFrame([(1, b"The red, red house"), (2, None), (3, b"")], "id bigint, body binary")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = encoder(path).tokenizer.get_vocab_size()
    known = language_model.with_ids(texts, path, size)
    assert language_model.with_ids(known, "no such file", size) is known
    got = {r.id: np.frombuffer(r.ids, np.uint16).tolist() for r in known.collect()}
    assert got == {1: np.frombuffer(encoder(path).encode_one(b"The red, red house"), "<u4").tolist(), 2: [], 3: []}


def test_baseline_matches_word_counts(spark, small_documents, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    extra = spark.createDataFrame([(None, "The the"), (70001, None), (70002, ""), (70003, "the rare-word x"), (70003, "the rare-word x")], "doc_id bigint, text string")
    docs = small_documents.select("doc_id", "text").limit(80).union(extra).cache()
    got = language_model.score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in docs.collect()]
    counts = Counter(w for i, t in texts if i is not None and i % 7 != 2 for w in t)
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = sorted((i or 0, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / space) for w in t), 4)) for i, t in texts)
    assert sorted((r.id or 0, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in got)


def test_word_order_is_learned_from_texts_after_a_long_one(spark):
    """Made-up texts: the first id has a very long text, and only later ones say which word follows which."""
    rows = [(0, "a " * 700_000)] + [(i, "red blue " * 60) for i in range(1, 300)] + [(1000, "red blue " * 20), (1001, "red red blue blue " * 10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 1000).where("id >= 1000").collect()}
    assert got[1000] > got[1001] + 5


def test_mixture_over_a_table_equals_the_one_in_memory(spark, small_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = encoder(path).tokenizer.get_vocab_size()
    texts = small_documents.select(F.col("text").cast("binary").alias("body")).repartition(3).cache()
    ids = [np.frombuffer(i, "<u4") for i in encoder(path).encode([r.body for r in texts.collect()])]
    here, there = (language_model.AttentionModel(np.bincount(np.concatenate(ids), minlength=size)) for _ in range(2))
    here.fit(ids, rounds=3, epochs=0)
    pairs = language_model.neighbour_counts(texts, path, size)
    assert pairs.agg(F.sum("times")).first()[0] == sum(len(i) + 1 for i in ids)
    language_model.fit_mixture(there, pairs, rounds=3)
    assert np.allclose(here.experts, there.experts, rtol=1e-2, atol=1e-7) and np.allclose(here.last, there.last, atol=1e-2)
