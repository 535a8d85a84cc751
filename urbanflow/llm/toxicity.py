"""Toxicity by a classifier chain over the label categories.

One linear model per category is fitted in a given order.  Each later model also
sees the probabilities of the earlier categories.  While fitting, these come
from models that did not see the row (out-of-fold), so later models learn how
far they can be trusted; at scoring time the full models feed each other.

Features are indicators of hashed byte n-grams of the lower-cased text, so
inflected insults share most of them.  The models are fitted to a bounded sample
of labelled rows; every text is scored whole.  Null and empty texts have no
n-grams and are scored by the constants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.linear import bounded_sample, fit_hinge, fit_sigmoid, gram_ids, labelled_features, probability

BITS = 20
SIZES = (4, 5)
#: Most labelled rows that the chain is fitted to.
MAX_LABELLED = 5_000
FOLDS = 3


def features(text: bytes | None) -> np.ndarray:
    return gram_ids(b" " + text.lower() + b" " if text else None, SIZES, BITS)


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, tuple[float, float]]]:
    """Weights and sigmoid of each category, in the order of the columns of ``labels``.

    Weight 2 ** BITS + j belongs to the probability of category j.
    """
    many = labels.shape[1]
    size, base = (1 << BITS) + many, 1 << BITS
    fold, earlier, chain = np.arange(len(rows)) % FOLDS, np.zeros((len(rows), many)), []
    for j in range(many):
        extra = np.arange(base, base + j, dtype=np.uint32)
        full = [np.concatenate([ids, extra]) for ids in rows]
        place = {id(ids): i for i, ids in enumerate(full)}

        def value(ids: np.ndarray) -> np.ndarray:
            v = np.full(len(ids), 0.1)
            v[len(ids) - j:] = earlier[place[id(ids)], :j]
            return v

        y, margins = np.where(labels[:, j] > 0, 1.0, -1.0), np.zeros(len(rows))
        for k in range(FOLDS):
            seen = np.flatnonzero(fold != k)
            w = fit_hinge([full[i] for i in seen], value, y[seen], size)
            for i in np.flatnonzero(fold == k):
                margins[i] = w[full[i]] @ value(full[i]) + w[-1]
        sigmoid = fit_sigmoid(margins, y > 0)
        earlier[:, j] = [probability(m, sigmoid) for m in margins]
        chain.append((fit_hinge(full, value, y, size).astype(np.float32), sigmoid))
    return chain


def chain_scores(chain: list[tuple[np.ndarray, tuple[float, float]]], text: bytes | None) -> list[float]:
    """Probabilities of all categories for one text, each computed from the earlier ones."""
    ids, base, found = features(text), 1 << BITS, []
    for weights, sigmoid in chain:
        margin = 0.1 * weights[ids].sum(dtype=np.float64) + weights[-1]
        margin += sum(p * weights[base + j] for j, p in enumerate(found))
        found.append(probability(margin, sigmoid))
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], doc_id: str = "doc_id", text: str = "text",
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and one probability per category for every row of ``docs``.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a
    null among them are not used.
    """
    known = bounded_sample(labels.select(doc_id, *categories).dropna(), doc_id, max_labelled)
    chain = docs.sparkSession.sparkContext.broadcast(fit_chain(*labelled_features(docs, known, doc_id, text, categories, features)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chain_scores(chain.value, t.as_py()) for t in batch.column(1)]
            columns = list(zip(*found)) or [()] * len(categories)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.float64()) for c in columns]], ["doc_id", *categories])

    plain = docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("binary"))
    return plain.mapInArrow(score, f"doc_id bigint, {', '.join(f'{c} double' for c in categories)}")
