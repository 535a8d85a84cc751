"""Text quality from a support vector machine over naive Bayes features.

Features are indicators of hashed byte n-grams and of repeated neighbouring
words.  Each indicator is scaled by the log ratio of its smoothed counts in
both classes; a linear model with hinge loss is then fitted to the scaled
vectors by dual coordinate descent.  A sigmoid over held-back margins turns
its output into the probability of label 1.

Only a bounded sample of labelled rows is used for fitting; every text is
scored whole.  Null and empty texts are scored by the constant alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.linear import bounded_sample, fit_hinge, fit_sigmoid, gram_ids, labelled_features, probability

BITS = 18
SIZES = (2, 3)
#: Most labelled rows that the model is fitted to.
MAX_LABELLED = 12_000


def features(text: bytes | None) -> np.ndarray:
    """Indicators of the text's n-grams and, above them, of words that repeat their neighbour."""
    words = (text or b"").split()
    twice = sum(map(bytes.__eq__, words, words[1:]))
    marks = [(1 << BITS) + k for k, share in enumerate((0.02, 0.1, 0.3)) if twice > share * len(words)]
    return np.concatenate([gram_ids(text, SIZES, BITS), np.array(marks, dtype=np.uint32)])


@dataclass
class Model:
    """Class log-count ratios, weights with the constant last, and the sigmoid."""

    ratios: np.ndarray
    weights: np.ndarray
    sigmoid: tuple[float, float]

    def margin(self, ids: np.ndarray) -> float:
        return float(self.weights[ids] @ scaled(self.ratios, ids) + self.weights[-1])

    def score(self, text: bytes | None) -> float:
        return probability(self.margin(features(text)), self.sigmoid)


def scaled(ratios: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Log-count ratios of the given features, for a vector of unit length."""
    return ratios[ids] / np.sqrt(max(len(ids), 1))


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray, size: int) -> np.ndarray:
    counts = np.ones((2, size))
    for ids, label in zip(rows, y):
        counts[int(label > 0)][ids] += 1
    share = counts / counts.sum(1, keepdims=True)
    return np.log(share[1] / share[0])


def fit(rows: list[np.ndarray], positive: np.ndarray, folds: int = 3) -> Model:
    size, y = (1 << BITS) + 3, np.where(positive > 0, 1.0, -1.0)
    fold, margins = np.arange(len(rows)) % folds, np.zeros(len(rows))

    def train(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = [rows[i] for i in some]
        ratios = log_count_ratios(part, y[some], size)
        return ratios, fit_hinge(part, lambda ids: scaled(ratios, ids), y[some], size)

    for k in range(folds):
        ratios, weights = train(np.flatnonzero(fold != k))
        held = Model(ratios, weights, (1.0, 0.0))
        for i in np.flatnonzero(fold == k):
            margins[i] = held.margin(rows[i])
    return Model(*train(np.arange(len(rows))), fit_sigmoid(margins, positive > 0))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``."""
    known = bounded_sample(labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()), doc_id, max_labelled)
    rows, values = labelled_features(docs, known, doc_id, text, [label], features)
    model = docs.sparkSession.sparkContext.broadcast(fit(rows, values[:, 0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    plain = docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("binary"))
    return plain.mapInArrow(score, "doc_id bigint, score double")
