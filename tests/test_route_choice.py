"""Routes under traffic on a hand-made square of roads."""

from __future__ import annotations

from datetime import datetime

import pytest

from urbanflow.plans import route_choice

# 1 -> 2 -> 4 is free-flow fastest; 1 -> 3 -> 4 is faster when 2 -> 4 is slow at 8 o'clock.
OBSERVED = [(8, 1, 2, 10.0, 12.0), (8, 2, 4, 10.0, 50.0), (8, 2, 4, 10.0, 70.0), (8, 1, 3, 15.0, 15.0), (8, 3, 4, 15.0, None),
            (9, 1, 2, 10.0, 10.0), (9, 2, 4, 10.0, 11.0)]


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 1.0), (4, 1.0, 1.0)], "node_id bigint, x double, y double")


def test_slow_edge_moves_the_route(spark, nodes):
    trips = spark.createDataFrame([("a", 1, 4, [1, 2, 4], 20.0, datetime(2024, 1, 1, h)) for h in (8, 9)],
                                  "trip_id string, start_node bigint, end_node bigint, path array<bigint>, route_time_s double, trip_start_timestamp timestamp")
    seen = spark.createDataFrame(OBSERVED, "hour_of_day int, u bigint, v bigint, free_flow_s double, inferred_s double")
    got = {r["hour_of_day"]: r for r in route_choice.traffic_routes(trips, seen, nodes).collect()}
    assert (got[8]["traffic_route"], got[8]["traffic_s"], got[8]["free_flow_route_s"], got[8]["same_route"]) == ([1, 3, 4], 30.0, 72.0, False)
    assert (got[9]["traffic_route"], got[9]["traffic_s"], got[9]["free_flow_s"], got[9]["same_route"]) == ([1, 2, 4], 21.0, 20.0, True)


def test_regret_is_what_the_planned_route_costs_more(spark, nodes):
    pairs = spark.createDataFrame([(8, 1, 4), (9, 1, 4)], "hour_of_day int, start_node bigint, end_node bigint")
    rows = [(h, u, v, actual if h == 9 else forecast, actual) for h in (8, 9)
            for u, v, forecast, actual in ((1, 2, 10.0, 10.0), (2, 4, 10.0, 60.0), (1, 3, 15.0, 15.0), (3, 4, 15.0, 15.0))]
    network = spark.createDataFrame(rows, "hour_of_day int, u bigint, v bigint, forecast_s double, actual_s double")
    got = {r["hour_of_day"]: (r["best_s"], r["planned_s"], r["regret_s"], r["same_route"]) for r in route_choice.route_regret(pairs, network, nodes).collect()}
    assert got == {8: (30.0, 70.0, 40.0, False), 9: (30.0, 30.0, 0.0, True)}
