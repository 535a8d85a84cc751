import numpy as np

from urbanflow.llm import linear, quality_classifier, toxicity


def labelled(spark, rng, many=600):
    # Made-up texts: bad ones shout, toxic ones hold one of three invented insults.
    rows, labels = [], []
    for i in range(many):
        words = [rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "en", "ing"]) for _ in range(rng.randint(8, 150))]
        bad, toxic = i % 5 == 0, i % 5 in (1, 2)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorkwit", "grubnak", "flimsod"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, i))
        labels.append((i, int(not bad), int(bad), int(toxic)))
    docs = spark.createDataFrame(rows + [(9000, None, 0), (9001, "", 0), (None, "x", 0), (9002, "a" * 200_000, 0)], "doc_id bigint, text string, score int")
    return docs, spark.createDataFrame(labels + [(9001, None, None, None)], "doc_id bigint, quality int, bad int, toxic int")


def test_quality_on_held_out_rows(spark, rng):
    docs, labels = labelled(spark, rng)
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, labels.where("doc_id % 4 != 2")).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    held = [i for i in range(600) if i % 4 == 2]
    assert np.mean([(got[i] >= 0.5) == (i % 5 != 0) for i in held]) > 0.97


def test_toxicity_on_held_out_rows(spark, rng):
    docs, labels = labelled(spark, rng)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels.where("doc_id % 4 != 2"), ["bad", "toxic"]).collect()}
    held = [i for i in range(600) if i % 4 == 2]
    assert len(got) == docs.count()
    assert np.mean([(got[i].toxic >= 0.5) == (i % 5 in (1, 2)) for i in held]) > 0.95
    assert np.mean([(got[i].bad >= 0.5) == (i % 5 == 0) for i in held]) > 0.95


def test_later_models_use_earlier_categories(rng):
    # The second label is the opposite of the first, which alone shows in the features.
    first = np.array([rng.random() < 0.5 for _ in range(300)])
    rows = [np.array([7 if a else 8, 100 + rng.randrange(50)], dtype=np.uint32) for a in first]
    chain = toxicity.fit_chain(rows, np.stack([first, ~first], 1).astype(float))
    assert chain[1][0][1 << toxicity.BITS] < 0


def test_grams_are_distinct_and_sorted():
    ids = linear.gram_ids("abcabcabé".encode(), (3,), 18)
    assert len(ids) == len({b"abcabcab\xc3\xa9"[i:i + 3] for i in range(8)}) and list(ids) == sorted(set(ids))
    assert len(linear.gram_ids(None, (3,), 18)) == len(linear.gram_ids(b"ab", (3,), 18)) == 0
