"""Distance and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Mean earth radius used when snapping points to road nodes, in metres.
SNAP_RADIUS_M = 6371009.0


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def wkt_point(text) -> tuple[Column, Column]:
    """Longitude and latitude parsed from 'POINT (lon lat)'; null when absent."""
    t = F.col(text) if isinstance(text, str) else text
    pattern = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    lon = F.nullif(F.regexp_extract(t, pattern, 1), F.lit("")).try_cast("double")
    lat = F.nullif(F.regexp_extract(t, pattern, 2), F.lit("")).try_cast("double")
    return lon, lat
