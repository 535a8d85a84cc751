"""Road network jobs: attribute cleaning, free-flow times, size and regions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.sources.tables import persist_result, read_table

# Lane count used when a class has no known lanes.
DEFAULT_LANES = 1.0
MPH_TO_KPH = 1.609344


def edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_edges")


def lanes_raw(c: str = "lanes") -> F.Column:
    """Mean of the lane entries made only of digits; null when none."""
    nums = F.transform(F.filter(F.col(c), lambda x: x.rlike(r"^\d+$")), lambda x: x.cast("double"))
    return F.when(F.size(nums) > 0, F.aggregate(nums, F.lit(0.0), lambda a, x: a + x) / F.size(nums))


def clean_edges(e: DataFrame) -> DataFrame:
    """Road class, default flags and lane counts; unknown ones get the class's most common count."""
    base = e.select("u", "v", "key", F.col("highway")[0].alias("road_class"),
                    F.coalesce("access", F.lit("yes")).alias("access"),
                    F.coalesce("junction", F.lit("no")).alias("junction"),
                    F.coalesce("bridge", F.lit("no")).alias("bridge"),
                    F.coalesce("tunnel", F.lit("no")).alias("tunnel"), lanes_raw().alias("lanes_raw"))
    known = base.where(F.col("lanes_raw").isNotNull())
    stats = known.groupBy("road_class").agg(F.mode("lanes_raw", True).alias("_mode"))
    typical = F.coalesce("_mode", F.lit(DEFAULT_LANES))
    return base.join(F.broadcast(stats), "road_class", "left").select(
        "u", "v", "key", "road_class", "access", "junction", "bridge", "tunnel", "lanes_raw",
        F.coalesce("lanes_raw", typical).alias("lanes_filled"))


def road_edge_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Normalized road edge attributes with numeric, filled lane counts."""
    return clean_edges(edges(spark, root))


def posted_speed_kph(c: str = "maxspeed") -> F.Column:
    """Mean of valid speed entries: 'N mph' converted, a bare number in km/h; null when none."""
    def one(x):
        mph = F.regexp_extract(x, r"^\s*(\d+(?:\.\d+)?)\s*mph\s*$", 1)
        kph = F.regexp_extract(x, r"^\s*(\d+(?:\.\d+)?)\s*$", 1)
        return F.when(mph != "", mph.cast("double") * MPH_TO_KPH).when(kph != "", kph.cast("double"))
    vals = F.filter(F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), one), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.size(vals))


def travel_times(e: DataFrame) -> DataFrame:
    """Shortest parallel edge per (u, v) with free-flow speed (km/h) and time (s)."""
    sp = e.select("u", "v", "key", "length", F.col("highway")[0].alias("road_class"),
                  posted_speed_kph().alias("posted"))
    class_mean = sp.where(F.col("posted").isNotNull()).groupBy("road_class").agg(F.avg("posted").alias("_cls"))
    overall = class_mean.agg(F.avg("_cls")).first()[0]
    w = Window.partitionBy("u", "v").orderBy("length", "key")
    best = sp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    speed = F.coalesce("posted", "_cls", F.lit(overall))
    return (best.join(F.broadcast(class_mean), "road_class", "left")
            .select("u", "v", "key", "length", "road_class", speed.alias("speed_kph"))
            .withColumn("time_s", F.col("length") / (F.col("speed_kph") / 3.6)))


def edge_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Free-flow speed and travel time for each directed link (shortest parallel edge)."""
    return travel_times(edges(spark, root))


EDGE_TRAVEL_TIMES_SQL = """
WITH sp AS (SELECT u, v, key, length, highway[1] AS road_class,
   list_avg(list_filter(list_transform(coalesce(maxspeed, []), lambda x:
     CASE WHEN regexp_matches(x, '^\\s*(\\d+(\\.\\d+)?)\\s*mph\\s*$') THEN CAST(regexp_extract(x, '^\\s*(\\d+(\\.\\d+)?)', 1) AS DOUBLE) * 1.609344
          WHEN regexp_matches(x, '^\\s*(\\d+(\\.\\d+)?)\\s*$') THEN CAST(regexp_extract(x, '^\\s*(\\d+(\\.\\d+)?)', 1) AS DOUBLE) END),
     lambda y: y IS NOT NULL)) AS posted FROM road_edges),
cm AS (SELECT road_class, avg(posted) AS cls FROM sp WHERE posted IS NOT NULL GROUP BY 1),
ov AS (SELECT avg(cls) AS o FROM cm),
b AS (SELECT * FROM sp QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY length, key) = 1)
SELECT u, v, key, length, b.road_class, coalesce(posted, cls, o) AS speed_kph, length / (coalesce(posted, cls, o) / 3.6) AS time_s
FROM b LEFT JOIN cm USING (road_class), ov
"""


def road_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Nodes, directed edges, road km, mean degree and isolated nodes."""
    n = read_table(spark, root, "road_nodes")
    e = edges(spark, root)
    used = e.select(F.col("u").alias("node_id")).union(e.select(F.col("v").alias("node_id"))).distinct()
    iso = n.join(used, "node_id", "left_anti").count()
    ne = e.agg(F.count(F.lit(1)).alias("edges"), (F.sum("length") / 1000.0).alias("road_km")).first()
    nn = n.count()
    return spark.createDataFrame([(nn, ne["edges"], ne["road_km"], 2.0 * ne["edges"] / nn if nn else None, iso)],
                                 "nodes bigint, edges bigint, road_km double, mean_degree double, isolated_nodes bigint")


ROAD_NETWORK_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM road_nodes) AS nodes, (SELECT count(*) FROM road_edges) AS edges,
       (SELECT sum(length) / 1000.0 FROM road_edges) AS road_km,
       2.0 * (SELECT count(*) FROM road_edges) / (SELECT count(*) FROM road_nodes) AS mean_degree,
       (SELECT count(*) FROM road_nodes WHERE node_id NOT IN (SELECT u FROM road_edges UNION SELECT v FROM road_edges)) AS isolated_nodes
"""


def edge_midpoints(spark: SparkSession, root: str) -> DataFrame:
    n = read_table(spark, root, "road_nodes").select("node_id", "x", "y")
    e = edges(spark, root).select("u", "v", "key")
    a = n.select(F.col("node_id").alias("u"), F.col("x").alias("ux"), F.col("y").alias("uy"))
    b = n.select(F.col("node_id").alias("v"), F.col("x").alias("vx"), F.col("y").alias("vy"))
    return e.join(a, "u").join(b, "v").select("u", "v", "key", ((F.col("ux") + F.col("vx")) / 2).alias("px"),
                                                ((F.col("uy") + F.col("vy")) / 2).alias("py"))


def lloyd_refine(points: DataFrame, centres: list[tuple[float, float]], max_iter: int = 100) -> tuple[DataFrame, list]:
    """Lloyd iterations from the given centres until no point changes cluster.

    The k centres (k is small and fixed) are inlined as a literal array, so
    assignment is a projection and each update is one grouped mean.
    """
    pts = points.cache()
    prev = None
    for _ in range(max_iter):
        arr = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"), F.lit(i).alias("i"))
                        for i, (x, y) in enumerate(centres)])
        best = F.array_min(F.transform(arr, lambda c: F.struct(
            (F.pow(F.col("px") - c["x"], 2) + F.pow(F.col("py") - c["y"], 2)).alias("d"), c["i"].alias("i"))))
        assigned = pts.withColumn("cluster", best["i"])
        means = {r["cluster"]: (r["x"], r["y"]) for r in
                 assigned.groupBy("cluster").agg(F.avg("px").alias("x"), F.avg("py").alias("y")).collect()}
        new = [means.get(i, c) for i, c in enumerate(centres)]
        if new == prev or new == centres:
            centres = new
            break
        prev, centres = centres, new
    arr = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"), F.lit(i).alias("i"))
                    for i, (x, y) in enumerate(centres)])
    best = F.array_min(F.transform(arr, lambda c: F.struct(
        (F.pow(F.col("px") - c["x"], 2) + F.pow(F.col("py") - c["y"], 2)).alias("d"), c["i"].alias("i"))))
    return pts.withColumn("cluster", best["i"]).withColumn("sq_err", best["d"]), centres


def region_labels(spark: SparkSession, root: str, k: int = 29, seed: int = 42) -> DataFrame:
    pts = edge_midpoints(spark, root)
    vec = VectorAssembler(inputCols=["px", "py"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9).fit(vec)
    centres = [tuple(map(float, c)) for c in model.clusterCenters()]
    labelled, _ = lloyd_refine(pts, centres)
    return labelled


def road_region_clustering(spark: SparkSession, root: str, k: int = 29, seed: int = 42) -> DataFrame:
    """k-means regions of road edges by midpoint; within-cluster error is written aside."""
    labelled = region_labels(spark, root, k, seed)
    persist_result(labelled.groupBy("cluster").agg(F.sum("sq_err").alias("sq_err"), F.count(F.lit(1)).alias("edges")),
                   "road_region_error")
    return labelled.select("u", "v", "key", F.col("cluster").cast("int").alias("region"))
