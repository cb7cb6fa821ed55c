"""Geospatial expressions for coordinate validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Plain decimal strings in [-90, 90] and [-180, 180]. Using a regex keeps the bounds exact at any precision.
_LATITUDE = r"\A-?0*(?:[1-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)\z"
_LONGITUDE = r"\A-?0*(?:(?:1[0-7]|[1-9])?[0-9](?:\.[0-9]+)?|180(?:\.0+)?)\z"


def has_valid_latitude() -> Column:
    """Check that ``latitude`` is a plain decimal string in [-90, 90]."""
    return F.col("latitude").rlike(_LATITUDE)


def has_valid_longitude() -> Column:
    """Check that ``longitude`` is a plain decimal string in [-180, 180]."""
    return F.col("longitude").rlike(_LONGITUDE)


def has_valid_position() -> Column:
    """Check that both coordinates are valid."""
    return has_valid_latitude() & has_valid_longitude()


def coordinates() -> list[Column]:
    """Return ``latitude`` and ``longitude`` cast to double."""
    return [
        F.col(name).try_cast("double").alias(name) for name in ("latitude", "longitude")
    ]


def grid_cell(degrees: Column) -> Column:
    """Return ``floor(degrees * 100)`` for a valid decimal string. Uses the digits, as 0.29 * 100 < 29 with floats."""
    integer_part = F.substring_index(degrees, ".", 1)
    fraction = F.substr(degrees, F.length(integer_part) + 2)
    truncated = F.concat(integer_part, F.rpad(fraction, 2, "0")).try_cast("int")
    has_remainder = F.replace(F.substr(fraction, F.lit(3)), F.lit("0")) != ""
    return truncated - (degrees.startswith("-") & has_remainder).cast("int")


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of `coordinates`, or null if either is null."""
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(start.latitude))
        * F.cos(F.radians(end.latitude))
        * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centered ``x``, ``y`` and ``z`` in meters, which are continuous across the antimeridian."""
    radius = EARTH_RADIUS_KM * 1000
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": radius * F.cos(lat_rad) * F.cos(lon_rad),
        "y": radius * F.cos(lat_rad) * F.sin(lon_rad),
        "z": radius * F.sin(lat_rad),
    }
