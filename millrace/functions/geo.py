"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


def position(latitude: Column, longitude: Column) -> Column:
    """Build a latitude/longitude struct, or null if either coordinate is null."""
    point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return when(latitude.isNotNull() & longitude.isNotNull(), point)


def interpolate_position(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between two nearby positions."""
    return position(
        *(
            start[axis] + fraction * (end[axis] - start[axis])
            for axis in ("latitude", "longitude")
        )
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions in kilometres."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
