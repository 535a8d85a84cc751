"""Exact sample sizes and numbering, and the fleet feed against its own JSON."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from urbanflow.plans import bikes, fleet, rides
from urbanflow.sources.tables import read_table


def test_uniform_sample_is_exact_distinct_and_repeatable(spark, root_odd):
    current = {(r["trip_id"], r["trip_start_timestamp"], r["fare"]) for r in rides.current_rides(spark, root_odd).collect()}
    got = [tuple(r) for r in rides.uniform_sample(spark, root_odd).collect()]
    assert len(got) == len(set(got)) == len(current) // 10 and set(got) <= current
    assert set(got) == {tuple(r) for r in rides.uniform_sample(spark, root_odd).collect()}
    assert set(got) != {tuple(r) for r in rides.uniform_sample(spark, root_odd, seed=7).collect()}


def test_ride_numbers_are_dense(spark, root_odd):
    got = rides.trip_id_renumbering(spark, root_odd).collect()
    ids = {r["trip_id"] for r in read_table(spark, root_odd, "ride_trips").select("trip_id").distinct().collect()}
    assert {r["trip_id"] for r in got} == ids and sorted(r["trip_no"] for r in got) == list(range(1, len(ids) + 1))


def test_fleet_tables_equal_the_parsed_payloads(spark, root_odd):
    cars, places, depots = Counter(), Counter(), Counter()
    for r in read_table(spark, root_odd, "fleet_payloads").collect():
        try:
            doc = json.loads(r["body"] or "")
        except ValueError:
            continue
        if doc.get("Status") != "Success":
            continue
        for car, facts in (doc["Response"].get("Cars") or {}).items():
            booked = facts.get("Location") or []
            cars[r["payload_id"], car, facts.get("Make"), ", ".join(facts.get("Accessories") or []), len(booked)] += 1
            places.update((r["payload_id"], car, b["LocationID"]) for b in booked)
        depots.update((r["payload_id"], d["LocationID"], d["Name"]) for d in doc["Response"].get("Locations") or [])
    assert Counter((r["payload_id"], r["car_id"], r["make"], r["accessories"], r["n_locations"]) for r in fleet.fleet_cars(spark, root_odd).collect()) == cars
    assert Counter((r["payload_id"], r["car_id"], r["location_id"]) for r in fleet.fleet_car_locations(spark, root_odd).collect()) == places
    assert Counter((r["payload_id"], r["location_id"], r["name"]) for r in fleet.fleet_depot_locations(spark, root_odd).collect()) == depots


def test_busiest_tracts_rank_the_hourly_demand(spark, root_odd):
    hours = bikes.tract_hour_demand(spark, root_odd).toPandas()
    want = hours.groupby("tract_id")["outflow"].agg(["sum", "mean"])
    got = bikes.busiest_tracts(spark, root_odd).toPandas().set_index("tract_id")
    assert (got["total"] == want["sum"].reindex(got.index)).all() and len(got) == len(want)
    assert got.sort_values("rank_total")["total"].is_monotonic_decreasing and got.sort_values("rank_mean")["mean"].round(9).is_monotonic_decreasing
    assert sorted(got["rank_total"]) == sorted(got["rank_mean"]) == list(range(1, len(got) + 1))
