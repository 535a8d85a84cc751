"""Exact k-means over integer vectors, with centroids filtered by n-simplex bounds.

A few vectors serve as pivots.  Distances to the pivots alone place every vector
as the apex of a simplex above them: its foot in the pivots' own space and its
height above it.  Two apexes are at least as far apart as on the same side of
the base, and at most as far as on opposite sides, whatever the number of
dimensions.  Apexes are computed once and stored beside the vectors; each round
compares them with those of the centroids and computes exact integer distances
only to centroids whose lower bound does not exceed the least upper bound.

Components are ``floor(scale * x)``.  Vectors without exactly ``dims`` components,
or with a null or non-finite one, are left out.  Repeated rows count as often as
they occur; rows without an id join a cluster but start none.  Of equally near
centroids the first wins, and a centroid without vectors stays where it is.  With
fewer vectors than clusters there are as many clusters as vectors, and an empty
table gives an empty result.  Components beyond ``LARGEST`` raise an error, as
squared distances would not fit a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.sources.tables import persist_result

#: Greatest size of a component after scaling.
LARGEST = 1 << 26
#: A pivot whose squared height above the earlier ones is a smaller part of its squared distance adds nothing but rounding errors.
FLAT = 1e-4
#: Part of the squared sizes that covers the rounding of bounds.
ROUNDING = 1e-7


class Simplex:
    """Places points above a base of pivots by their distances to the pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots[:1]
        self.base = np.zeros((0, 0))
        for pivot in pivots[1:]:
            place = self.apexes(pivot[None])[0]
            if place[-1] ** 2 > FLAT * (place ** 2).sum():
                grown = np.zeros((len(place), len(place)))
                grown[:-1, :-1], grown[-1] = self.base, place
                self.base, self.pivots = grown, np.vstack([self.pivots, pivot])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Foot and height of each point; the first pivot is the origin."""
        squares = np.stack([((points - p) ** 2).sum(1) for p in self.pivots], 1).astype(np.float64)
        sides = (squares[:, :1] - squares[:, 1:] + (self.base ** 2).sum(1)) / 2
        foot = np.zeros_like(sides)
        for k, edge in enumerate(self.base):
            foot[:, k] = (sides[:, k] - (foot[:, :k] * edge[:k]).sum(1)) / edge[k]
        height = np.sqrt(np.maximum(squares[:, 0] - (foot ** 2).sum(1), 0))
        return np.column_stack([foot, height])


def possible(apexes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of ``others`` may be the nearest one to each apex."""
    flat = ((apexes[:, None, :-1] - others[None, :, :-1]) ** 2).sum(-1)
    here, there = apexes[:, None, -1], others[None, :, -1]
    slack = ROUNDING * ((apexes ** 2).sum(1)[:, None] + (others ** 2).sum(1) + 1)
    most = (flat + (here + there) ** 2 + slack).min(1, keepdims=True)
    return flat + (here - there) ** 2 - slack <= most


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the exact squared distance to it."""
    best, distance = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for k, open_ in enumerate(possible(apexes, places).T):
        rows = np.flatnonzero(open_)
        found = ((points[rows] - centroids[k]) ** 2).sum(1)
        closer = found < distance[rows]
        best[rows[closer]], distance[rows[closer]] = k, found[closer]
    return best, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _integers(vectors: DataFrame, vec_id: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``id`` and integer ``point`` of the usable vectors."""
    whole = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = (F.size(vector) == dims) & F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(
        F.col(vec_id).cast("bigint").alias("id"), F.transform(whole, lambda x: F.floor(x * scale)).alias("point"))


def _placed(points: DataFrame, simplex: Simplex, dims: int) -> DataFrame:
    """``points`` with their apexes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), dims)
            if own.size and np.abs(own).max() > LARGEST:
                raise ValueError(f"a component exceeds {LARGEST} after scaling")
            places = pa.array(list(simplex.apexes(own)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], ["id", "point", "apex"])

    return points.mapInArrow(place, "id bigint, point array<bigint>, apex array<double>")


def _assigned(placed: DataFrame, simplex: Simplex, centroids: np.ndarray, then: Callable, schema: str) -> DataFrame:
    """``then`` applied to each task's iterator of (ids, points, cluster numbers, distances)."""
    places, dims = simplex.apexes(centroids), centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                points = _matrix(batch.column(1), dims)
                yield batch.column(0), points, *nearest(points, _matrix(batch.column(2), places.shape[1]), centroids, places)

        yield from then(found())

    return placed.mapInArrow(assign, schema)


def _moved(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: exact means of their vectors, rounded down."""
    k, dims = centroids.shape

    def add_up(found):
        sums = np.zeros((k, dims + 1), dtype=np.int64)
        for _, points, cluster, _ in found:
            for c in range(k):
                own = points[cluster == c]
                sums[c, :dims] += own.sum(0)
                sums[c, dims] += len(own)
        cells = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*cells, sums.ravel())], ["cluster", "at", "total"])

    parts = _assigned(placed, simplex, centroids, add_up, "cluster bigint, at bigint, total bigint")
    totals = {(r["cluster"], r["at"]): int(r["total"])
              for r in parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    moved = centroids.copy()
    for c in range(k):
        if many := totals.get((c, dims)):
            moved[c] = [totals[c, at] // many for at in range(dims)]
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 64, clusters: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per usable vector: ``id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and the final ``centroid``.

    Clusters start at the vectors whose ids, written after the seed, have the
    smallest hashes.  These are also the pivots.
    """
    points = _integers(vectors, vec_id, vector, dims, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.where("id is not null").orderBy(drawn, "point").limit(clusters).collect() or points.orderBy("point").limit(1).collect()
    schema = "id bigint, cluster int, distance bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema + ", cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = np.array([r["point"] for r in first], dtype=np.int64)
    simplex = Simplex(centroids)
    placed = persist_result(_placed(points, simplex, dims), "simplex-apexes")
    for _ in range(rounds):
        centroids = _moved(placed, simplex, centroids)

    def rows(found):
        for ids, _, cluster, distance in found:
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = persist_result(_assigned(placed, simplex, centroids, rows, schema), "nearest-centroids")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
