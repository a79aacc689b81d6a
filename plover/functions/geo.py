"""Map projection and grid cells for point data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used by the world map's Mercator projection.
EARTH_RADIUS_M = 6370997.0


def _scale(lat_ts: float) -> float:
    return EARTH_RADIUS_M * math.cos(math.radians(lat_ts))


def _g(lat: Column) -> Column:
    return F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_x(lon: Column, lat_ts: float = 20.0) -> Column:
    """Easting in metres from the frame's west edge (-180), rounded half away from zero."""
    return F.round(F.lit(_scale(lat_ts)) * F.radians(lon + F.lit(180.0))).cast("bigint")


def mercator_y(lat: Column, lat_ts: float = 20.0, max_lat: float = 80.0) -> Column:
    """Northing in metres from the frame's south edge (-max_lat)."""
    g0 = math.log(math.tan(math.pi / 4 + math.radians(-max_lat) / 2))
    return F.round(F.lit(_scale(lat_ts)) * (_g(lat) - F.lit(g0))).cast("bigint")


def grid_cell(value: Column, upper: float) -> Column:
    """One-degree cell index; the upper frame edge folds into the last cell."""
    return F.when(value == F.lit(upper), F.lit(int(upper) - 1)).otherwise(F.floor(value)).cast("int")
