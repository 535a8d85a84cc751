import hashlib
import math
import os

import numpy as np

from urbanflow.llm import simplex_clusters
from urbanflow.sources.tables import read_table


def plain_clusters(rows, dims, clusters, rounds, scale, seed):
    """Every vector against every centroid, in Python integers."""
    points = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in first[:clusters]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(p, c)), k) for k, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [p for (_, p), (_, c) in zip(points, nearest) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i or -1, k, d, tuple(centroids[k])) for (i, _), (d, k) in zip(points, assign()))


def found(vectors, **options):
    return sorted((r["id"] or -1, r["cluster"], r["distance"], tuple(r["centroid"]))
                  for r in simplex_clusters.cluster_vectors(vectors, **options).collect())


def test_equals_comparing_every_vector_with_every_centroid(spark):
    vectors = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "embeddings").limit(150)
    vectors = vectors.union(vectors.limit(5)).withColumnRenamed("label", "cluster")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    assert found(vectors, rounds=3) == plain_clusters(rows, 64, 8, 3, 1024, 3)


def test_ties_copies_and_unusable_vectors(spark, rng):
    rows = [(k, [rng.randint(-2, 2) / 2 for _ in range(3)]) for k in range(80)]
    rows += [(90, [1.0, None, 0.0]), (91, [float("nan"), 0.0, 0.0]), (92, [float("inf"), 0.0, 0.0]), (93, [1.0]), (94, []), (95, None), (None, [0.5, 0.5, 0.5]), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for clusters in (1, 5, 200):
        assert found(vectors, dims=3, clusters=clusters, rounds=4, scale=4) == plain_clusters(rows, 3, clusters, 4, 4, 3)
    assert simplex_clusters.cluster_vectors(vectors.limit(0)).count() == 0


def test_bounds_enclose_distances_and_spare_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (8, 64))
    points = np.repeat(middles, 200, 0) + rng.integers(-60, 60, (1600, 64))
    simplex = simplex_clusters.Simplex(points[::200])
    a, b = simplex.apexes(points), simplex.apexes(middles)
    exact = ((points[:, None] - middles[None]) ** 2).sum(-1)
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(-1)
    assert (flat + (a[:, None, -1] - b[None, :, -1]) ** 2 <= exact * (1 + 1e-9) + 1e-3).all()
    assert (flat + (a[:, None, -1] + b[None, :, -1]) ** 2 >= exact * (1 - 1e-9) - 1e-3).all()
    assert simplex_clusters.possible(a, b).mean() < 0.2
