"""Geospatial functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range. NaN is out of range; a null coordinate yields null."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in kilometres between two positions given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    half_chord = F.sqrt(lat_term + lon_term)
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in km, which are continuous at the antimeridian and poles."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    )


def from_cartesian(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Project a Cartesian point (see :func:`to_cartesian`) onto the surface and return its latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))
