"""Linear classifiers over hashed character n-grams, fitted by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_ids(text: bytes | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Sorted distinct hashes of the byte n-grams of a text, below 2 ** ``bits``."""
    b = np.frombuffer(text or b"", dtype=np.uint8).astype(np.uint64)
    parts = []
    for size in sizes:
        n = len(b) - size + 1
        if n > 0:
            code = np.full(n, size, dtype=np.uint64)
            for i in range(size):
                code = (code << np.uint64(8)) | b[i:i + n]
            parts.append(((code * _ODD) >> np.uint64(64 - bits)).astype(np.uint32))
    if not parts:
        return np.empty(0, dtype=np.uint32)
    ids = np.concatenate(parts)
    ids.sort()
    return ids[np.concatenate([[True], ids[1:] != ids[:-1]])]


def bounded_sample(labels: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows, the same ones each time, spread evenly over the keys."""
    return labels.orderBy(F.xxhash64(F.col(key)), key).limit(most)


def labelled_features(docs: DataFrame, labels: DataFrame, key: str, text: str, targets: list[str], features):
    """Feature ids and target values of the labelled texts, for fitting: (list of arrays, array)."""
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
            .join(F.broadcast(labels.select(F.col(key).alias("_key"), *[F.col(t).cast("double") for t in targets])), "_key"))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([features(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, *batch.columns[2:]], ["key", "ids", *targets])

    schema = f"key bigint, ids binary, {', '.join(f'{t} double' for t in targets)}"
    table = rows.mapInArrow(turn, schema).toArrow().sort_by("key")
    values = np.array([table[t].to_numpy() for t in targets]).T.reshape(-1, len(targets))
    return [np.frombuffer(x, dtype=np.uint32) for x in table["ids"].to_pylist()], values


def fit_hinge(rows: list[np.ndarray], scale, y: np.ndarray, size: int, cost: float = 1.0, epochs: int = 12) -> np.ndarray:
    """Weights of a linear model with hinge loss; the last one is the constant.

    Row i has the value ``scale(ids)`` at its feature ids.  Each step solves for
    one row's dual variable.  Both classes weigh the same in total.
    """
    rng, w = np.random.default_rng(7), np.zeros(size + 1)
    values = [scale(r) for r in rows]
    squares = np.array([float(v @ v) + 1 for v in values])
    share = np.array([max((y == s).sum(), 1) for s in (-1, 1)]) * 2 / max(len(y), 1)
    caps, alpha = np.where(y > 0, cost / share[1], cost / share[0]), np.zeros(len(y))
    for _ in range(epochs):
        before = alpha.copy()
        for i in rng.permutation(len(rows)):
            ids, v = rows[i], values[i]
            gradient = y[i] * (w[ids] @ v + w[-1]) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), caps[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[ids] += step * v
                w[-1] += step
                alpha[i] = new
        if np.abs(alpha - before).sum() <= 0.01 * alpha.sum():
            break
    return w


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton's method on the log loss."""
    a, b = 1.0, 0.0
    x = np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(h, x.T @ (p - positive) + 1e-3 * np.array([a, b]))
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    return float(a), float(b)


def probability(margin: float, sigmoid: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(sigmoid[0] * margin + sigmoid[1], -30, 30))))
