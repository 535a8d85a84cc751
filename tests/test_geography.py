import datetime as dt
import math
from urbanflow.plans.weather import monthly_daylight, solar_table


def test_solar_events(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(61)]
    sites = [("greenwich", d, 51.4779, 0.0) for d in days] + [("west", d, 43.7, -79.4) for d in days] + [("pole", dt.date(2024, 6, 21), 80.0, 10.0)]
    rows = solar_table(spark.createDataFrame(sites, "station_id string, date date, latitude double, longitude double")).collect()
    assert len(rows) == 2 * len(days)  # the polar summer day has no sunset
    assert all(v is not None for r in rows for v in r)
    found = next(r for r in rows if r.station_id == "greenwich" and r.date == dt.date(2024, 3, 20))
    # Published times for Greenwich on that date: sunrise 06:03, sunset 18:13 UTC.
    for event, hour, minute in (("sunrise", 6, 3), ("sunset", 18, 13)):
        assert abs((found[event] - dt.datetime(2024, 3, 20, hour, minute)).total_seconds()) < 120


def test_monthly_daylight_counts_each_date_once(spark):
    rows = [("a", dt.date(2023, 3, 1), 11.0), ("a", dt.date(2023, 3, 1), 11.0), ("a", dt.date(2024, 3, 2), 12.0), ("a", dt.date(2024, 4, 1), 13.0)]
    found = monthly_daylight(spark.createDataFrame(rows, "station_id string, date date, daylight_h double")).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 2, 11.5), ("a", 4, 1, 13.0)]
