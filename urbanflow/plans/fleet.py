"""Fleet feed jobs over the stored payload table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.sources import fleet
from urbanflow.sources.tables import persist_result, read_table


def fleet_car_locations(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and booked location; skipped payloads are counted and written."""
    payloads = read_table(spark, root, "fleet_payloads")
    persist_result(fleet.payload_outcomes(payloads), "fleet_payload_outcomes")
    return fleet.car_locations(payloads)


def fleet_cars(spark: SparkSession, root: str) -> DataFrame:
    """One row per car per successful payload, with its booking count."""
    return fleet.cars(read_table(spark, root, "fleet_payloads"))


def fleet_depot_locations(spark: SparkSession, root: str) -> DataFrame:
    """Depot list carried in successful payloads."""
    return fleet.depots(read_table(spark, root, "fleet_payloads"))
