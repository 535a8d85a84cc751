"""Log probabilities of whole texts under a small causal self-attention model.

The model reads subword ids.  A query attends to the ids before it within a
context window; together they choose the weights of a mixture of ``EXPERTS``
distributions over the vocabulary, which gives the probability of the next id.
Within words, counts of neighbouring ids come first, and the mixture gets what
they leave (absolute discounting).
Windows overlap by half, so every id is scored once with at least half a window
of context, many windows at a time.  An end id closes each text and is scored too.

Everything is learned from all training texts, whose ids are made once.  Spark counts ids and neighbouring
ids.  The mixture given the last id alone comes first, by expectation maximisation:
each round sums what the experts explain over the table of neighbouring ids.
Attention follows, by gradient descent: in each pass every task goes through its own
texts from the same start, and the changes are averaged, those of an id's embedding
by how often each task met it.

Next to the model's score stands a baseline: smoothed counts of whole words over
all training texts.  Frequent words, of which there is a fixed number, are
looked up in each task; all other words are joined to their counts.

Null and empty texts consist of the end alone.
"""

from __future__ import annotations

import copy
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.subwords import encoder
from urbanflow.sources.tables import persist_result

#: New ids per window; a window has as many earlier ones.
STRIDE = 16
WIDTH = 16
EXPERTS = 32
#: Rounds of expectation maximisation, and passes of gradient descent over the training texts.
ROUNDS = 40
PASSES = 3
#: Ids that a task learns from at least, so that many small files do not leave each task a few steps.
TASK_IDS = 1_000_000
#: Most pairs of neighbouring ids that are kept; rarer ones are left to the mixture.
KEPT_PAIRS = 1_000_000
DISCOUNT = 0.75
_SLOT_BITS = 21
#: Words whose counts every task holds.
FREQUENT_WORDS = 200_000
#: Distinct words, and pairs of neighbouring ids, that a task counts before it passes them on.
HELD_WORDS = 300_000
HELD_PAIRS = 2_000_000
#: Sums over tasks are taken in whole multiples of one part in so many, so that their order does not matter.
_PARTS = 1 << 16
_LEARNED = ("embed", "query", "key", "value", "seen")
_END = b""


class AttentionModel:
    """One head of causal attention over a window, followed by a mixture of vocabulary distributions."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        """``counts``: how often each id occurs in all training texts; the last two ids are start and end."""
        rng, self.size = np.random.default_rng(seed), len(counts)
        self.prior = ((counts + 1) / (counts + 1).sum()).astype(np.float64)
        self.embed = rng.normal(0, 0.3, (self.size + 1, WIDTH)).astype(np.float32)
        self.embed[-1] = 0  # padding
        self.query, self.key, self.value = (rng.normal(0, WIDTH ** -0.5, (WIDTH, WIDTH)).astype(np.float32) for _ in range(3))
        self.seen = rng.normal(0, 0.1, (WIDTH, EXPERTS)).astype(np.float32)
        self.last = np.zeros((self.size + 1, EXPERTS), dtype=np.float32)
        self.experts = self.normalised(self.prior[:, None] * np.exp(rng.normal(0, 0.7, (self.size, EXPERTS))))
        ago = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)[None]
        self.causal = np.where(ago >= 0, np.exp(-0.05 * np.maximum(ago, 0)), 0).astype(np.float32)

        self.pairs = np.full(1 << _SLOT_BITS, -1, dtype=np.int64)
        self.shares = np.zeros(1 << _SLOT_BITS, dtype=np.float32)
        self.left = np.ones(self.size, dtype=np.float32)

    @staticmethod
    def slots(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def add_pairs(self, pairs: np.ndarray, times: np.ndarray, counts: np.ndarray) -> None:
        """Use the given counts of neighbouring ids (first * size + second); of two in one slot the more frequent stays."""
        order = np.argsort(times, kind="stable")
        pairs, times = pairs[order], times[order]
        slots = self.slots(pairs)
        self.pairs[slots] = pairs
        there = self.pairs[slots] == pairs
        pairs, slots = pairs[there], slots[there]
        firsts = pairs // self.size
        shares = np.maximum(times[there] - DISCOUNT, 0) / np.maximum(counts[firsts], 1)
        self.shares[slots] = shares
        self.left = np.maximum(1 - np.bincount(firsts, shares, self.size), 1e-9).astype(np.float32)

    @staticmethod
    def normalised(weights: np.ndarray) -> np.ndarray:
        return (weights / weights.sum(0)).astype(np.float32)

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each window (earlier and new ones) and the ids that follow the new ones; -1 where there are none."""
        inputs, targets = [], []
        for ids in texts:
            blocks = -(-(len(ids) + 1) // STRIDE)
            x = np.full((blocks + 1) * STRIDE, self.size, dtype=np.int64)
            y = np.full(blocks * STRIDE, -1, dtype=np.int64)
            x[STRIDE], x[STRIDE + 1:STRIDE + 1 + len(ids)] = self.size - 2, ids
            y[:len(ids)], y[len(ids)] = ids, self.size - 1
            x = x.reshape(-1, STRIDE)
            inputs.append(np.concatenate([x[:-1], x[1:]], 1))
            targets.append(y.reshape(-1, STRIDE))
        return np.concatenate(inputs), np.concatenate(targets)

    def attend(self, x: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Attention weights of the new ids over their window, the attended values, the sums of the weights, and what ``x`` finds in ``tables``."""
        query, key, value = found = tables[0].take(x[:, STRIDE:], 0), tables[1].take(x, 0), tables[2].take(x, 0)
        weights = np.matmul(query, key.transpose(0, 2, 1))
        np.exp(weights, out=weights)
        weights *= self.causal
        summed = np.matmul(weights, value)
        return weights, summed[..., :-1] / summed[..., -1:], summed[..., -1:], found

    def tables(self, ids: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
        """Queries, keys and values of ``ids``; the last value column counts the attended ids and is 0 for padding."""
        embed, real = self.embed[ids], np.ones((self.size + 1, 1), dtype=np.float32)
        real[-1] = 0
        return (embed @ self.query * WIDTH ** -0.5, embed @ self.key, np.hstack([embed @ self.value, real[ids]]))

    def mixture(self, x: np.ndarray, attended: np.ndarray) -> np.ndarray:
        """Weights of the experts for each new id of each window."""
        gates = attended @ self.seen
        gates += self.last.take(x[:, STRIDE:], 0)
        np.exp(gates, out=gates)
        gates /= (gates @ np.ones(EXPERTS, dtype=np.float32))[..., None]
        return gates

    def fit(self, texts: list[np.ndarray], rounds: int = ROUNDS, epochs: int = PASSES) -> None:
        """Train in memory, first the mixture given the last id alone, then the attention that corrects it."""
        pairs, times = neighbours(texts, self.size)
        for _ in range(rounds):
            blame = explained(pairs, times, np.exp(self.last), self.experts, self.left)
            by_last, by_following = np.zeros((2, self.size, EXPERTS))
            add_by(by_last, pairs // self.size, blame)
            add_by(by_following, pairs % self.size, blame)
            self.mix(by_last, by_following)
        rng, moments = np.random.default_rng(1), self.moments()
        for _ in range(epochs):
            self.descend(texts, rng, moments)

    def mix(self, by_last: np.ndarray, by_following: np.ndarray) -> None:
        """Set the mixture weights of each last id and the experts' distributions from what each expert explains."""
        share = by_last.sum(0) + 1e-6
        share /= share.sum()
        found = by_last + 2 * share
        self.last[:-1] = np.log(found / found.sum(1, keepdims=True))
        self.experts = self.normalised(200 * self.prior[:, None] + by_following)

    def moments(self) -> dict:
        """Running mean squares of the gradients, the number of steps, and the step that last met each id."""
        return {n: np.zeros_like(getattr(self, n)) for n in _LEARNED} | {"steps": 0, "met": np.zeros(self.size + 1, dtype=np.int64)}

    def descend(self, texts: list[np.ndarray], rng: np.random.Generator, moments: dict, batch: int = 1024, rate: float = 0.02) -> np.ndarray:
        """Go once through all windows of the texts; returns how often each row of ``rows`` was used.

        A step touches only the embeddings of its own ids.  The mean squares of the others
        shrink by as many steps as they were away once they are met again.
        """
        xs, ys = self.windows(texts)
        place = np.zeros(self.size + 1, dtype=np.int64)
        for part in np.array_split(rng.permutation(len(xs)), max(len(xs) // batch, 1)):
            x, y = xs[part], ys[part]
            ids = np.flatnonzero(np.bincount(x.ravel(), minlength=self.size + 1))
            place[ids] = np.arange(len(ids))
            moments["steps"] += 1
            away = np.float32(0.95) ** (moments["steps"] - moments["met"][ids])[:, None].astype(np.float32)
            moments["met"][ids] = moments["steps"]
            for name, change in self.gradients(x, y, ids, place[x]).items():
                rows, kept = (ids, away) if name == "embed" else (slice(None), 0.95)
                squares = kept * moments[name][rows] + 0.05 * change ** 2
                moments[name][rows] = squares
                getattr(self, name)[rows] += rate * change / (np.sqrt(squares) + 1e-6)
        used = np.full(len(self.rows()), len(xs))
        used[:self.size + 1] = np.bincount(xs.ravel(), minlength=self.size + 1)
        return used

    def rows(self) -> np.ndarray:
        """What gradient descent learns, as rows of one width; the embeddings come first."""
        return np.concatenate([getattr(self, n).reshape(-1, WIDTH) for n in _LEARNED])

    def change(self, rows: np.ndarray) -> None:
        """Add ``rows`` to what ``rows()`` returns."""
        for n in _LEARNED:
            own = getattr(self, n)
            own += rows[:own.size // WIDTH].reshape(own.shape)
            rows = rows[own.size // WIDTH:]

    def gradients(self, x: np.ndarray, y: np.ndarray, ids: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the attention's parameters over some windows.

        ``ids`` are the distinct ids of ``x``, and ``place`` says where each id of ``x`` stands
        among them; embeddings get one row for each of them.
        """
        weights, attended, total, (query, key, value) = self.attend(place, self.tables(ids))
        gates = self.mixture(x, attended)
        weight = np.where(y >= 0, self.left[np.minimum(x[:, STRIDE:], self.size - 1)], 0)[..., None]
        weight /= max(weight.sum(), 1e-9)
        push = self.experts.take(y, 0, mode="wrap")  # becomes the wanted change of the mixture's logits
        push *= weight / np.maximum(np.einsum("wsk,wsk->ws", gates, push), 1e-30)[..., None]
        push -= weight
        push *= gates

        d_attended = push @ self.seen.T / total
        d_scores = np.matmul(np.concatenate([d_attended, -np.einsum("wsk,wsk->ws", d_attended, attended)[..., None]], -1), value.transpose(0, 2, 1))
        d_scores *= weights
        d_query = np.matmul(d_scores, key) * WIDTH ** -0.5
        d_window = np.concatenate([np.matmul(d_scores.transpose(0, 2, 1), query), np.matmul(weights.transpose(0, 2, 1), d_attended)], -1)

        def flat(a: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1])

        before = self.embed.take(x, 0)
        d_key, d_value = np.hsplit(flat(before).T @ flat(d_window), 2)
        d_embed = d_window @ np.vstack([self.key.T, self.value.T])
        d_embed[:, STRIDE:] += d_query @ self.query.T
        embed = np.zeros(len(ids) * WIDTH, dtype=np.float32)
        np.add.at(embed, (place[..., None] * WIDTH + np.arange(WIDTH)).ravel(), d_embed.ravel())
        embed = embed.reshape(-1, WIDTH)
        embed[ids == self.size] = 0
        return {"seen": flat(attended).T @ flat(push), "query": flat(before[:, STRIDE:]).T @ flat(d_query), "key": d_key, "value": d_value, "embed": embed}

    def score(self, texts: list[np.ndarray], tables: tuple[np.ndarray, ...], windows: int = 2048) -> np.ndarray:
        """Base-10 log probability of each text, its end included."""
        x, y = self.windows(texts)
        logs = np.zeros(len(x))
        for at in range(0, len(x), windows):
            part, after = x[at:at + windows], y[at:at + windows]
            gates = self.mixture(part, self.attend(part, tables)[1])
            found = np.einsum("wsk,wsk->ws", gates, self.experts.take(after, 0, mode="wrap"))
            last = np.minimum(part[:, STRIDE:], self.size - 1)
            pairs = last * self.size + after
            slots = self.slots(pairs)
            found = found * self.left[last] + self.shares[slots] * (self.pairs[slots] == pairs)
            logs[at:at + windows] = np.where(after >= 0, np.log10(np.maximum(found, 1e-30)), 0).sum(1)
        firsts = np.cumsum([0] + [-(-(len(t) + 1) // STRIDE) for t in texts[:-1]])
        return np.add.reduceat(logs, firsts)


def neighbours(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of neighbouring ids (first * size + second), start and end of each text included, and their counts."""
    ids = np.concatenate([part for t in texts for part in ([size - 2], t, [size - 1])]).astype(np.int64)
    pairs = ids[:-1] * size + ids[1:]
    return np.unique(pairs[ids[:-1] != size - 1], return_counts=True)


def explained(pairs: np.ndarray, times: np.ndarray, gates: np.ndarray, experts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many of each pair's occurrences each expert explains, of those that the pair counts leave."""
    last, following = pairs // len(experts), pairs % len(experts)
    blame = gates[last] * experts[following]
    return blame * (times * left[last] / np.maximum(blame.sum(1), 1e-30))[:, None]


def add_by(sums: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``sums`` that its key names."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        sums[keys[order][starts]] += np.add.reduceat(values[order], starts, dtype=np.float64)


def _sum_over_tasks(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, width: int) -> np.ndarray:
    """Sum of the arrays (``size`` x ``width``) that ``task`` makes of each partition."""
    names = [f"v{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.rint(task(batches) * _PARTS).astype(np.int64)
        there = np.flatnonzero(found.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(c) for c in found[there].T)], ["row", *names])

    summed = (rows.mapInArrow(run, "row bigint, " + ", ".join(f"{n} bigint" for n in names))
              .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((size, width))
    out[summed["row"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], 1) / _PARTS
    return out


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``times`` over all rows of ``body``; the empty word counts the ends."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

        held: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                held.update((body.as_py() or b"").lower().split())
                held[_END] += 1
                if len(held) > HELD_WORDS:
                    yield passed(held)
                    held = Counter()
        yield passed(held)

    return texts.select("body").mapInArrow(count, "word binary, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def subword_counts(counts: DataFrame, path: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each id and of the most frequent pairs within words, from the counts of all words.

    Returns the counts by id, the pairs as first * size + second, and their counts.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            words, times = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            coded = [np.frombuffer(i, "<u4") for i in coder.encode(words)]
            ids, lengths = np.concatenate(coded).astype(np.int64), np.array([len(i) for i in coded])
            repeated, ends = np.repeat(times, lengths), np.cumsum(lengths)[:-1]
            inside = np.ones(max(len(ids) - 1, 0), dtype=bool)
            inside[ends[(ends > 0) & (ends < len(ids))] - 1] = False
            keys = np.concatenate([-1 - ids, (ids[:-1] * size + ids[1:])[inside]])
            distinct, place = np.unique(keys, return_inverse=True)
            total = np.bincount(place, np.concatenate([repeated, repeated[:-1][inside]])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(total)], ["key", "times"])

    summed = persist_result(counts.mapInArrow(spread, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("times")), "subword-counts")
    single = summed.where("key < 0").toArrow()
    pairs = summed.where("key >= 0").orderBy(F.desc("times"), "key").limit(KEPT_PAIRS).toArrow()
    out = np.zeros(size)
    out[-1 - single["key"].to_numpy()] = single["times"].to_numpy()
    return out, pairs["key"].to_numpy(), pairs["times"].to_numpy()


def _baseline(docs: DataFrame, counts: DataFrame, total: int, distinct: int) -> DataFrame:
    """``id``, ``key``, ``n_tokens``, ``n_known`` and ``base_score`` per row of ``docs``."""
    spark = docs.sparkSession
    frequent = counts.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow()
    space = math.log10(total + distinct + 1)
    logs = dict(zip(frequent["word"].to_pylist(), (np.log10(frequent["times"].to_numpy() + 1.0) - space).tolist()))
    least = int(frequent["times"].to_numpy().min()) if len(frequent) else 0
    known = spark.sparkContext.broadcast(logs)
    names = ["id", "key", "n_tokens", "n_known", "base", "word", "times"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.int64()]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for i, key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (body.as_py() or b"").lower().split()
                words.append(_END)
                found = [table.get(w) for w in words]
                logs = [x for x in found if x is not None]
                rare = Counter(w for w, x in zip(words, found) if x is None) if len(logs) < len(words) else {}
                for column, one, more in zip(rows, (i, key, len(words), len(logs), math.fsum(logs), None, None), (i, key, None, None, None, rare, rare.values())):
                    column.append(one)
                    column.extend(more if more is rare or isinstance(more, type({}.values())) else [more] * len(rare))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)

    parts = persist_result(docs.select("id", "key", "body").mapInArrow(
        look_up, "id bigint, key bigint, n_tokens bigint, n_known bigint, base double, word binary, times bigint"), "word-logs")
    rare = counts.where(F.col("times") <= least).select("word", F.col("times").alias("c"))
    joined = parts.where("word is not null").join(rare, "word", "left")
    rest = joined.groupBy("id", "key").agg(
        F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.coalesce("c", F.lit(0)) + F.lit(1.0)) - space)).alias("more_base"))
    return (parts.where("word is null").groupBy("id", "key")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("n_tokens").alias("n_tokens"), F.first("n_known").alias("n_known"), F.first("base").alias("base"))
            .join(rest.withColumnsRenamed({"id": "r_id", "key": "r_key"}), F.col("id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")), "left")
            .select("id", "key", "n_tokens", (F.col("n_known") + F.coalesce(F.col("more_known") / F.col("rows"), F.lit(0))).cast("bigint").alias("n_known"),
                    (F.col("base") + F.coalesce(F.col("more_base") / F.col("rows"), F.lit(0.0))).alias("base_score")))


def with_ids(texts: DataFrame, path: str, size: int) -> DataFrame:
    """``texts`` with the ``ids`` of each ``body`` in its place, packed in the least integers that hold ``size``; known ids stay."""
    if "ids" in texts.columns:
        return texts
    kept = [c for c in texts.columns if c != "body"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(encoder(path).encode_one(body.as_py()), "<u4").astype(np.min_scalar_type(size)).tobytes() for body in batch.column("body")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(ids, pa.binary())], [*kept, "ids"])

    return texts.mapInArrow(encode, ", ".join([*(f"{n} {t}" for n, t in texts.dtypes if n != "body"), "ids binary"]))


def _unpacked(column: pa.Array, size: int, many: int = 256) -> Iterator[list[np.ndarray]]:
    """Ids of the texts in a column that ``with_ids`` made, ``many`` texts at a time."""
    for at in range(0, len(column), many):
        yield [np.frombuffer(i.as_py(), np.min_scalar_type(size)).astype(np.int64) for i in column.slice(at, many)]


def neighbour_counts(texts: DataFrame, path: str, size: int) -> DataFrame:
    """``pair`` (first * size + second) and ``times`` of all neighbouring ids in the texts, across words too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for ids in (ids for batch in batches for ids in _unpacked(batch.column(0), size)):
            pairs, times = neighbours(ids, size)
            held, place = np.unique(np.concatenate([held, pairs]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64)
            if len(held) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "times"])
                held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "times"])

    summed = with_ids(texts, path, size).select("ids").mapInArrow(count, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
    return persist_result(summed.sortWithinPartitions("pair"), "neighbour-counts")


def fit_mixture(model: AttentionModel, pairs: DataFrame, rounds: int = ROUNDS) -> None:
    """Expectation maximisation over a table of neighbouring ids (``pair``, ``times``)."""
    size = model.size
    for _ in range(rounds):
        state = pairs.sparkSession.sparkContext.broadcast((np.exp(model.last), model.experts, model.left))

        def expect(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros((2 * size, EXPERTS))
            for batch in batches:
                pair = batch.column(0).to_numpy()
                blame = explained(pair, batch.column(1).to_numpy(), *state.value)
                add_by(out[:size], pair // size, blame)
                add_by(out[size:], pair % size, blame)
            return out

        found = _sum_over_tasks(pairs, expect, 2 * size, EXPERTS)
        model.mix(found[:size], found[size:])
        state.destroy()


def fit_attention(model: AttentionModel, texts: DataFrame, path: str, passes: int = PASSES) -> None:
    """Gradient descent over all windows of all texts; tasks learn side by side and their changes are averaged."""
    texts = with_ids(texts, path, model.size).select("ids")
    for turn in range(passes):
        start = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            own, before = copy.deepcopy(start.value), start.value.rows()
            rng, moments, used = np.random.default_rng(turn), own.moments(), np.zeros(len(before))
            for ids in (ids for batch in batches for ids in _unpacked(batch.column(0), own.size)):
                used += own.descend(ids, rng, moments)
            return np.hstack([(own.rows() - before) * used[:, None], used[:, None]])

        found = _sum_over_tasks(texts, learn, len(model.rows()), WIDTH + 1)
        model.change(found[:, :-1] / np.maximum(found[:, -1:], 1))
        start.destroy()


def train_model(texts: DataFrame, counts: DataFrame, path: str) -> AttentionModel:
    """A model of the training texts (``body`` or ``ids``) with the given word counts."""
    size = encoder(path).tokenizer.get_vocab_size()
    ids, pairs, times = subword_counts(counts.where(F.length("word") > 0), path, size)
    many = texts.count()
    ids[size - 1] += many
    model = AttentionModel(ids)
    model.add_pairs(pairs, times, ids)
    if many:
        fit_mixture(model, neighbour_counts(texts, path, size))
        fit_attention(model, texts.coalesce(max(int(ids.sum()) // TASK_IDS, 1)), path)
    return model


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Only rows for which ``training`` holds are learned from.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"),
                       F.col(text).cast("binary").alias("body"), F.coalesce(training, F.lit(False)).alias("learn"))
    texts = rows.where("learn")
    counts = persist_result(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    base = persist_result(_baseline(rows, counts, total, distinct), "baseline-scores")
    size = encoder(path).tokenizer.get_vocab_size()
    encoded = persist_result(with_ids(rows, path, size), "text-ids")
    model = docs.sparkSession.sparkContext.broadcast(train_model(encoded.where("learn"), counts, path))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.value.tables()
        for batch in batches:
            scores = [model.value.score(ids, tables) for ids in _unpacked(batch.column(2), size, 64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.empty(0), *scores]))], ["id", "key", "score"])

    scored = encoded.select("id", "key", "ids").mapInArrow(score, "id bigint, key bigint, score double")
    return (scored.join(base.withColumnsRenamed({"id": "b_id", "key": "b_key"}), F.col("id").eqNullSafe(F.col("b_id")) & (F.col("key") == F.col("b_key")))
            .select("id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"))
