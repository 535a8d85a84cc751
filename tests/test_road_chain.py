"""From rides to congestion levels on a hand-made road of four nodes, 1,000 m and 100 s apart."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from urbanflow.operators.graph import snap_points
from urbanflow.plans import roads
from urbanflow.sources.tables import read_table

NORTH = 41.9
EAST = {k: -87.7 + 0.02 * k for k in range(1, 5)}
METRES_PER_LON = 6371009 * 3.141592653589793 / 180 * 0.7443115  # at latitude 41.9


def rows_like(spark, table, rows):
    """Rows with the columns of ``table``; those not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in table.columns) for r in rows], table.schema)


@pytest.fixture(scope="module")
def road(spark, tmp_path_factory):
    """A folder with the rides, the road and the weather."""
    root, odd = str(tmp_path_factory.mktemp("road")), os.path.join(os.environ["TEST_DATA_DIR"], "odd")

    def ride(name, a, b, miles, seconds, off_m=0.0, hour=8):
        return {"trip_id": name, "trip_start_timestamp": datetime(2023, 6, 1, hour), "trip_end_timestamp": datetime(2023, 6, 1, hour, 30),
                "trip_seconds": seconds, "trip_miles": miles, "pickup_centroid_latitude": NORTH, "dropoff_centroid_latitude": NORTH,
                "pickup_centroid_longitude": EAST[a] + off_m / METRES_PER_LON, "dropoff_centroid_longitude": EAST[b],
                "received_at": datetime(2023, 6, 1, 12), "batch_file": "made_up_for_the_test.csv"}

    km = 1 / 1.609344
    trips = [ride("whole way", 1, 4, 3 * km, 600), ride("quick", 1, 3, 2 * km, 10), ride("no time", 2, 3, km, None, hour=9), ride("slow", 1, 2, km, 170, off_m=90),
             ride("detour", 1, 4, 3.6 * km, 600), ride("far off", 1, 4, 3 * km, 600, off_m=160), ride("same end", 2, 2, 0.0, 60), ride("no way back", 4, 1, 3 * km, 600)]
    # An earlier version of a ride, with other ends.
    trips.append(ride("whole way", 2, 1, km, 90) | {"received_at": datetime(2023, 6, 1, 11)})
    rows_like(spark, read_table(spark, odd, "ride_trips"), trips).write.parquet(f"{root}/ride_trips.parquet")
    spark.createDataFrame([(k, NORTH, EAST[k]) for k in EAST], "node_id bigint, y double, x double").write.parquet(f"{root}/road_nodes.parquet")
    edges = [{"u": k, "v": k + 1, "key": key, "length": length, "highway": ["primary"], "maxspeed": ["36"]} for k in (1, 2, 3) for key, length in ((0, 1000.0), (1, 1500.0))]
    rows_like(spark, read_table(spark, odd, "road_edges"), edges).write.parquet(f"{root}/road_edges.parquet")
    read_table(spark, odd, "weather_hourly").write.parquet(f"{root}/weather_hourly.parquet")
    return root


def test_free_flow_times_use_the_shortest_parallel_edge(spark, road):
    got = {(r["u"], r["v"]): (r["length"], round(r["time_s"], 6)) for r in roads.edge_travel_times(spark, road).collect()}
    assert got == {(k, k + 1): (1000.0, 100.0) for k in (1, 2, 3)}


def test_nearest_node_and_distance(spark, road):
    points = spark.createDataFrame([(NORTH, EAST[2] + 50 / METRES_PER_LON), (NORTH, (EAST[2] + EAST[3]) / 2), (10.0, 10.0)], "lat double, lon double")
    got = {round(r["lon"], 9): (r["node_id"], r["snap_m"]) for r in snap_points(points, read_table(spark, road, "road_nodes")).collect()}
    node, metres = got[round(EAST[2] + 50 / METRES_PER_LON, 9)]
    assert node == 2 and abs(metres - 50) < 0.1
    assert got[round((EAST[2] + EAST[3]) / 2, 9)][0] in (2, 3) and got[10.0] == (None, None)


def test_lane_counts_are_filled_with_the_class_mode(spark, road):
    base = read_table(spark, road, "road_edges")
    rows = [{"u": k, "v": 0, "key": 0, "highway": [c], "lanes": lanes} for k, (c, lanes) in enumerate(
        [("a", ["2"]), ("a", ["2", "x"]), ("a", ["3", "4"]), ("a", None), ("a", ["x"]), ("b", None)])]
    got = [r["lanes_filled"] for r in roads.clean_edges(rows_like(spark, base, rows)).orderBy("u").collect()]
    assert got == [2.0, 2.0, 3.5, 2.0, 2.0, 1.0]
