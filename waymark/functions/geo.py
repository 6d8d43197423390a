"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that both coordinates are in range and non-zero. The feeds use 0 for "unknown"."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & (latitude != 0)
        & (longitude != 0)
    )


def distance_m(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = (
        as_column(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.pi() / 2)


def to_cartesian_m(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, which avoids discontinuities at the antimeridian and poles."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )
