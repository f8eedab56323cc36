"""Geospatial functions for a spherical Earth model."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    return F.expr(
        f"{latitude} >= -90 AND {latitude} <= 90 AND {longitude} >= -180 AND {longitude} <= 180"
    )


def great_circle_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the great-circle distance in km between two positions, using the haversine formula."""
    lat_term = f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude})) * cos(radians({other_latitude})) * {lon_term}"
    # For antipodal points the haversine can exceed 1 by an ulp, which makes asin return NaN.
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def great_circle_matrix(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise `great_circle_km` distances between `latitude, longitude` rows in NumPy, for use in tasks."""
    lat_term, lon_term = (
        np.sin(np.radians(targets[:, axis] - origins[:, axis, None]) / 2) ** 2
        for axis in (0, 1)
    )
    haversine = (
        lat_term
        + np.cos(np.radians(origins[:, :1]))
        * np.cos(np.radians(targets[:, 0]))
        * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def to_east_north(dx: Column, dy: Column, dz: Column) -> tuple[Column, Column]:
    """Return the east and north components of an Earth-centred vector at the row's `latitude` and `longitude`."""
    east, north = _local_axes()
    return east[0] * dx + east[1] * dy, north[0] * dx + north[1] * dy + north[2] * dz


def from_east_north(east: Column, north: Column) -> list[Column]:
    """Convert east and north components to an Earth-centred vector. Inverse of `to_east_north`."""
    return [
        east * east_basis + north * north_basis
        for east_basis, north_basis in zip(*_local_axes())
    ]


def _local_axes() -> tuple[list[Column], list[Column]]:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    north = [
        -F.sin(latitude) * F.cos(longitude),
        -F.sin(latitude) * F.sin(longitude),
        F.cos(latitude),
    ]
    return [-F.sin(longitude), F.cos(longitude), F.lit(0.0)], north


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in km, which avoids edge cases at the poles and the antimeridian."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_KM}D * cos(radians({latitude})) * cos(radians({longitude}))"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_KM}D * cos(radians({latitude})) * sin(radians({longitude}))"
        ),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians({latitude}))"),
    }


def to_position(
    x: ColumnOrName = "x", y: ColumnOrName = "y", z: ColumnOrName = "z"
) -> dict[str, Column]:
    """Project an Earth-centred point onto the surface and return its `latitude` and `longitude`."""
    return {
        "latitude": F.degrees(F.atan2(z, F.hypot(x, y))),
        "longitude": F.degrees(F.atan2(y, x)),
    }
