"""Routes under observed traffic: how they differ from free-flow routes, and what a wrong forecast costs.

Each hour of day is a road network of its own, made of the edges observed in that
hour.  All networks are searched together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.graph import shortest_paths
from urbanflow.plans.routing import matched_trips, segment_observations
from urbanflow.sources.tables import persist_result, read_table

PAIR = ["hour_of_day", "start_node", "end_node"]
#: Share of the observed days, the last ones, whose traffic the forecast of the regret report does not know.
UNKNOWN_SHARE = 0.2


def hourly_network(observations: DataFrame) -> DataFrame:
    """Median ``traffic_s`` and ``free_flow_s`` per hour of day and edge; free-flow time where no travel time is known."""
    return observations.groupBy("hour_of_day", "u", "v").agg(
        F.coalesce(F.percentile("inferred_s", F.lit(0.5)), F.min("free_flow_s")).alias("traffic_s"), F.min("free_flow_s").alias("free_flow_s"))


def priced(routes: DataFrame, network: DataFrame, weight: str, by: list[str], name: str) -> DataFrame:
    """``by`` and the total ``weight`` of each ``path`` in the network of its hour."""
    steps = routes.select(*by, "path", F.posexplode(F.slice("path", 1, F.size("path") - 1)).alias("i", "u"))
    steps = steps.select(*by, "u", F.element_at("path", F.col("i") + 2).alias("v"))
    return steps.join(network.select("hour_of_day", "u", "v", weight), ["hour_of_day", "u", "v"]).groupBy(*by).agg(F.sum(weight).alias(name))


def traffic_routes(trips: DataFrame, observations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fastest and free-flow route of every node pair and hour of day in which trips start.

    ``trips`` carry their free-flow ``path`` and its ``route_time_s``; all its edges
    are observed in the trip's hour, so it is the free-flow route of that network too.
    """
    pairs = persist_result(trips.groupBy(F.hour("trip_start_timestamp").alias("hour_of_day"), "start_node", "end_node").agg(
        F.first("path").alias("path"), F.first("route_time_s").alias("free_flow_s")), "hourly-pairs")
    network = persist_result(hourly_network(observations), "hourly-network")
    fastest = shortest_paths(pairs, network.withColumnRenamed("free_flow_s", "length"), nodes, "traffic_s", ["hour_of_day"])
    same = F.col("traffic_route") == F.col("path")
    return (pairs.join(fastest.select(*PAIR, F.col("path").alias("traffic_route"), "cost"), PAIR)
            .join(priced(pairs, network, "traffic_s", PAIR, "free_flow_route_s"), PAIR)
            .select(*PAIR, "traffic_route", F.when(same, F.col("free_flow_route_s")).otherwise(F.col("cost")).alias("traffic_s"),
                    F.col("path").alias("free_flow_route"), "free_flow_s", "free_flow_route_s", same.alias("same_route")))


def traffic_route_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fastest route under the traffic of each hour of day next to the free-flow route."""
    trips = persist_result(matched_trips(spark, root), "matched-trips")
    return traffic_routes(trips, segment_observations(spark, root, trips), read_table(spark, root, "road_nodes"))


def route_regret(pairs: DataFrame, network: DataFrame, nodes: DataFrame) -> DataFrame:
    """What following the forecast costs: ``best_s``, ``planned_s``, ``regret_s`` and ``same_route`` per pair.

    ``network`` has ``forecast_s`` and ``actual_s`` per ``hour_of_day``, ``u`` and ``v``.
    The route that is fastest by the forecast is paid at actual times.  Both searches
    run as one.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("plan"), F.col(f"{k}_s").alias("seconds")) for k in ("forecast", "actual")])
    both = network.withColumn("k", F.explode(kinds)).select("hour_of_day", "u", "v", "k.*", F.lit(0.0).alias("length"))
    asked = pairs.withColumn("plan", F.explode(F.array(F.lit("forecast"), F.lit("actual"))))
    routes = persist_result(shortest_paths(asked, both, nodes, "seconds", ["hour_of_day", "plan"]).where("path is not null"), "planned-routes")
    paid = priced(routes, network, "actual_s", [*PAIR, "plan"], "seconds").join(routes.select(*PAIR, "plan", "path"), [*PAIR, "plan"])
    best = paid.where("plan = 'actual'").select(*PAIR, F.col("seconds").alias("best_s"), F.col("path").alias("best"))
    return paid.where("plan = 'forecast'").join(best, PAIR).select(
        *PAIR, "best_s", F.col("seconds").alias("planned_s"), (F.col("seconds") - F.col("best_s")).alias("regret_s"), (F.col("path") == F.col("best")).alias("same_route"))


def route_regret_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: time lost by following routes planned on earlier traffic, over the last fifth of the observed days.

    An edge's forecast is its earlier median in that hour of day, else over the whole
    day, else its free-flow time.  The single pairs are written aside.
    """
    trips = persist_result(matched_trips(spark, root), "matched-trips")
    seen = persist_result(segment_observations(spark, root, trips), "route-observations")
    first, last = seen.agg(F.min("start_ts"), F.max("start_ts")).first()
    schema = "hour_of_day int, pairs bigint, mean_regret_s double, mean_relative_regret double, same_route_share double"
    if first is None:
        return spark.createDataFrame([], schema)
    split = last - (last - first) * UNKNOWN_SHARE
    known, later = seen.where(F.col("start_ts") < split), seen.where(F.col("start_ts") >= split)
    all_day = known.groupBy("u", "v").agg(F.percentile("inferred_s", F.lit(0.5)).alias("day_s"))
    network = (hourly_network(later).withColumnRenamed("traffic_s", "actual_s")
               .join(hourly_network(known).select("hour_of_day", "u", "v", "traffic_s"), ["hour_of_day", "u", "v"], "left").join(all_day, ["u", "v"], "left")
               .select("hour_of_day", "u", "v", "actual_s", F.coalesce("traffic_s", "day_s", "free_flow_s").alias("forecast_s")))
    pairs = trips.where(F.col("trip_start_timestamp") >= split).select(F.hour("trip_start_timestamp").alias("hour_of_day"), "start_node", "end_node").distinct()
    lost = persist_result(route_regret(pairs, persist_result(network, "forecast-network"), read_table(spark, root, "road_nodes")), "route-regret")
    return lost.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("regret_s").alias("mean_regret_s"), F.avg(F.col("regret_s") / F.col("best_s")).alias("mean_relative_regret"),
        F.avg(F.col("same_route").cast("double")).alias("same_route_share"))
