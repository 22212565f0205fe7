"""Distance expressions on latitudes and longitudes in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Metres of one degree of latitude, for distances on a local plane.
METRES_PER_DEGREE = 111320.0


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Both coordinates are there and not both 0, which trackers send without a fix."""
    return F.coalesce((F.col(latitude) != 0) | (F.col(longitude) != 0), F.lit(False)) & \
        F.col(latitude).isNotNull() & F.col(longitude).isNotNull()


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere (haversine form, exact for short legs too)."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def on_unit_sphere(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """x, y and z of a place on a sphere of radius 1; the straight way between two is no longer than that along the ground."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
