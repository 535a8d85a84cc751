"""Rides joined with city events and with weather stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.geo import haversine
from urbanflow.functions.time import floor_hour
from urbanflow.operators.graph import snap_points
from urbanflow.operators.ranking import number_rows, seeded_hash
from urbanflow.plans.rides import CURRENT_RIDES_CTE, current_rides
from urbanflow.plans.weather import WEATHER_CLEAN_SQL, cleaned_weather
from urbanflow.sources.tables import persist_result, read_table


def event_cells(events: DataFrame, tol: float) -> DataFrame:
    """Each event listed under every (date, lat cell, lon cell) a nearby pickup can fall in.

    Cells are ``tol`` degrees wide, so a point within ``tol`` of the event on
    both axes lies in one of the 3 x 3 cells around the event's cell.  Dates
    run over the event's closed interval; a missing end means the start date
    alone and an end before the start gives no dates.
    """
    e = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    end = F.coalesce("end_date", "start_date")
    e = e.where(end >= F.col("start_date")).withColumn("date", F.explode(F.sequence("start_date", end)))
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (e.withColumn("dy", F.explode(near)).withColumn("dx", F.explode(near))
            .select("event_id", "event_name", "date", F.col("latitude").alias("e_lat"), F.col("longitude").alias("e_lon"),
                    (F.floor(F.col("latitude") / tol) + F.col("dy")).alias("cy"),
                    (F.floor(F.col("longitude") / tol) + F.col("dx")).alias("cx")))


PICKUP = ["date", "pickup_centroid_latitude", "pickup_centroid_longitude"]


def event_pickups(trips: DataFrame, events: DataFrame, tol: float) -> DataFrame:
    """Events near each distinct pickup day and point of ``trips`` (which has ``date``).

    Many rides share a pickup point, so the search runs once per day and point.
    """
    lat, lon = F.col(PICKUP[1]), F.col(PICKUP[2])
    places = trips.select(PICKUP).dropna().distinct().withColumns({"cy": F.floor(lat / tol), "cx": F.floor(lon / tol)})
    near = (F.abs(lat - F.col("e_lat")) <= tol) & (F.abs(lon - F.col("e_lon")) <= tol)
    return places.join(event_cells(events, tol), ["date", "cy", "cx"]).where(near).select(*PICKUP, "event_id", "event_name")


def proximity_matches(trips: DataFrame, events: DataFrame, tol: float = 0.01) -> DataFrame:
    """(trip, event) pairs where the pickup is within ``tol`` degrees on both axes on an event day."""
    dated = trips.withColumn("date", F.to_date("trip_start_timestamp"))
    return dated.join(event_pickups(dated, events, tol), PICKUP)


def proximity_flags(trips: DataFrame, events: DataFrame, tol: float = 0.01) -> DataFrame:
    """trip_id and near_event (1/0) for every trip; the row count is unchanged."""
    dated = trips.withColumn("date", F.to_date("trip_start_timestamp"))
    near = event_pickups(dated, events, tol).select(PICKUP).distinct().withColumn("near_event", F.lit(1))
    return dated.join(near, PICKUP, "left").select("trip_id", F.coalesce("near_event", F.lit(0)).alias("near_event"))


def event_proximity_flags(spark: SparkSession, root: str, tol: float = 0.01) -> DataFrame:
    """Flag each current ride picked up near a city event on one of its days."""
    return proximity_flags(current_rides(spark, root), read_table(spark, root, "city_events"), tol)


EVENT_MATCH_CTE = CURRENT_RIDES_CTE + """,
ev AS (SELECT * FROM city_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (SELECT c.trip_id, e.event_id, e.event_name, c.trip_start_timestamp FROM cur c JOIN ev e
      ON abs(c.pickup_centroid_latitude - e.latitude) <= 0.01 AND abs(c.pickup_centroid_longitude - e.longitude) <= 0.01
      AND CAST(c.trip_start_timestamp AS DATE) BETWEEN e.start_date AND coalesce(e.end_date, e.start_date))
"""
EVENT_PROXIMITY_FLAGS_SQL = "WITH " + EVENT_MATCH_CTE + """
SELECT trip_id, CAST(CASE WHEN trip_id IN (SELECT trip_id FROM m) THEN 1 ELSE 0 END AS INTEGER) AS near_event FROM cur
"""


def event_ride_matches(spark: SparkSession, root: str, tol: float = 0.01) -> DataFrame:
    """Every current ride and city event pair satisfying the proximity rule."""
    m = proximity_matches(current_rides(spark, root), read_table(spark, root, "city_events"), tol)
    return m.select("trip_id", "event_id", "event_name", "trip_start_timestamp")


EVENT_RIDE_MATCHES_SQL = "WITH " + EVENT_MATCH_CTE + "SELECT * FROM m"


#: Search distances for the nearest site in metres; the last one spans the globe.
SITE_SEARCH_M = [50_000.0, 500_000.0, 20_100_000.0]


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``station_id`` of the nearest site (ties: smaller id) and ``distance_km`` for each distinct (lat, lon).

    Points without a site within one search distance go on to the next.
    """
    nodes = sites.select(F.col("station_id").alias("node_id"), F.col("latitude").alias("y"), F.col("longitude").alias("x"))
    rest, found = points.select("lat", "lon").dropna().distinct(), []
    for limit in SITE_SEARCH_M:
        tried = persist_result(snap_points(rest, nodes, limit), "nearest-sites")
        found.append(tried.where(F.col("node_id").isNotNull()))
        rest = tried.where(F.col("node_id").isNull())
        if rest.isEmpty():
            break
    near = reduce(DataFrame.union, found).join(nodes, "node_id")
    return near.select("lat", "lon", F.col("node_id").alias("station_id"), haversine(F.col("lat"), F.col("lon"), F.col("y"), F.col("x")).alias("distance_km"))


def ride_weather_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Nearest observing weather site per ride and its observation at the start hour.

    The enriched table is written with a serial row id.
    """
    w = cleaned_weather(spark, root)
    sites = read_table(spark, root, "weather_sites").join(w.select("station_id").distinct(), "station_id", "left_semi")
    cur = current_rides(spark, root).select(
        "trip_id", F.col("pickup_centroid_latitude").alias("lat"), F.col("pickup_centroid_longitude").alias("lon"),
        floor_hour("trip_start_timestamp").alias("hour"))
    near = cur.join(nearest_sites(cur, sites), ["lat", "lon"])
    out = near.join(w.select("station_id", F.col("time").alias("hour"), "temp", "prcp", "wspd"), ["station_id", "hour"], "left").select(
        "trip_id", "station_id", "distance_km", "temp", "prcp", "wspd")
    numbered = number_rows(out.withColumn("_h", seeded_hash(1, "trip_id")), ["_h", "trip_id"], out="row_id").drop("_h")
    return persist_result(numbered, "rides_with_weather").drop("row_id")


RIDE_WEATHER_ENRICHMENT_SQL = "WITH " + CURRENT_RIDES_CTE + ", w AS (" + WEATHER_CLEAN_SQL + """),
s AS (SELECT * FROM weather_sites WHERE station_id IN (SELECT station_id FROM w)),
p AS (SELECT * FROM cur WHERE pickup_centroid_latitude IS NOT NULL AND pickup_centroid_longitude IS NOT NULL),
d AS (SELECT p.trip_id, p.trip_start_timestamp, s.station_id,
             2 * 6371.0 * asin(sqrt(least(pow(sin(radians(s.latitude - p.pickup_centroid_latitude) / 2), 2)
               + cos(radians(p.pickup_centroid_latitude)) * cos(radians(s.latitude))
               * pow(sin(radians(s.longitude - p.pickup_centroid_longitude) / 2), 2), 1.0))) AS dist
      FROM p, s),
n AS (SELECT trip_id, arg_min(trip_start_timestamp, (dist, station_id)) AS ts, min((dist, station_id)) AS best FROM d GROUP BY 1)
SELECT n.trip_id, n.best[2] AS station_id, n.best[1] AS distance_km, w.temp, w.prcp, w.wspd
FROM n LEFT JOIN w ON w.station_id = n.best[2] AND w.time = date_trunc('hour', n.ts)
"""
