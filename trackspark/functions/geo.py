"""Column expressions for coordinates, vectors and angles."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid parameters, and the default altitude for when the reported one isn't used.
EQUATORIAL_RADIUS_M = 6378137.0
ECCENTRICITY_SQUARED = 6.69437999014e-3
METRES_PER_FOOT = 0.3048
DEFAULT_ALTITUDE_FT = 30000.0

DEFAULT_HEIGHT_M = DEFAULT_ALTITUDE_FT * METRES_PER_FOOT
METRES_PER_NAUTICAL_MILE = 1852.0
METRES_PER_SECOND_PER_KNOT = METRES_PER_NAUTICAL_MILE / 3600
AXES = ("x", "y", "z")


def ecef(
    lat: Column, lon: Column, height_m: Column | float = DEFAULT_HEIGHT_M
) -> dict[str, Column]:
    """Return Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` in metres, as a dict for ``withColumns``."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    sin_lat = F.sin(lat_rad)
    prime_vertical_radius = EQUATORIAL_RADIUS_M / F.sqrt(
        1 - ECCENTRICITY_SQUARED * (sin_lat * sin_lat)
    )
    xy_radius = (prime_vertical_radius + height_m) * F.cos(lat_rad)
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": (prime_vertical_radius * (1 - ECCENTRICITY_SQUARED) + height_m) * sin_lat,
    }


def surface_position(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert an ECEF point on the ellipsoid to ``lat`` and ``lon``. Inverse of :func:`ecef` at height 0."""
    lat_rad = F.atan2(z, (1 - ECCENTRICITY_SQUARED) * F.hypot(x, y))
    return {"lat": F.degrees(lat_rad), "lon": F.degrees(F.atan2(y, x))}


def ground_velocity(
    lat: Column, lon: Column, speed_kt: Column, heading: Column
) -> dict[str, Column]:
    """Return the ECEF components of horizontal velocity in metres per second."""
    lat_rad = F.radians(lat)
    lon_rad = F.radians(lon)
    heading_rad = F.radians(heading)
    speed_mps = speed_kt * METRES_PER_SECOND_PER_KNOT
    v_north = speed_mps * F.cos(heading_rad)
    v_east = speed_mps * F.sin(heading_rad)
    v_radial = -v_north * F.sin(lat_rad)
    return {
        "x": v_radial * F.cos(lon_rad) - v_east * F.sin(lon_rad),
        "y": v_radial * F.sin(lon_rad) + v_east * F.cos(lon_rad),
        "z": v_north * F.cos(lat_rad),
    }


def height_from_altitude(altitude_ft: Column) -> Column:
    """Convert altitude in feet to metres above the ellipsoid, using the default height for nulls."""
    return F.coalesce(altitude_ft * METRES_PER_FOOT, F.lit(DEFAULT_HEIGHT_M))


def dot(first: Iterable[Column], second: Iterable[Column]) -> Column:
    """Return the dot product of two vectors."""
    return reduce(operator.add, map(operator.mul, first, second))


def norm(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of two or more components without intermediate overflow, or null if any is null."""
    return reduce(F.hypot, components)


def wrap_angle(degrees: Column, lower_bound: float = -180.0) -> Column:
    """Wrap an angle to the range ``[lower_bound, lower_bound + 360)``."""
    return F.pmod(degrees - lower_bound, F.lit(360.0)) + lower_bound


def angle_between(first: Column, second: Column) -> Column:
    """Return the smallest angle between two directions, from 0 to 180 degrees."""
    return F.abs(wrap_angle(second - first))
