"""Great-circle distance and position labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def six_decimals(x: Column) -> Column:
    """A coordinate rounded half away from zero to six decimals, printed with exactly six."""
    return x.try_cast("decimal(24,6)").cast("string")


def lat_long_label(lat: Column, lon: Column) -> Column:
    """'lat,lon' with six decimals each; NULL when either is NULL."""
    return F.concat(six_decimals(lat), F.lit(","), six_decimals(lon))
