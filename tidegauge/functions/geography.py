"""Geospatial expressions for a spherical Earth, with coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(long) <= 180)


def great_circle_km(
    lat: Column, long: Column, other_lat: Column, other_long: Column
) -> Column:
    """Return the haversine distance in kilometres, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    hav_angle = haversine(lat - other_lat) + cos_product * haversine(long - other_long)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
