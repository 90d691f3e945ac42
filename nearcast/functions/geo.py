"""Positions and distances on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
_EARTH_DIAMETER_M = 2 * EARTH_RADIUS_M


class Position(NamedTuple):
    """Names of the columns holding latitude and longitude in degrees."""

    lat: str
    lon: str


CLIENT = Position("lat", "lon")
SITE = Position("point_lat", "point_lon")


def is_valid(position: Position) -> Column:
    """Validate coordinates, returning false or null if they are null, NaN or out of range."""
    return F.expr(_is_valid_sql(position))


def haversine_m(a: Position, b: Position) -> Column:
    """Return the great-circle distance in metres, or null if either position is invalid."""
    # Clamp the haversine, since floating-point error can push it just above 1 for antipodal points.
    distance_sql = f"{_EARTH_DIAMETER_M} * asin(sqrt(least({_haversine_sql(a, b)}, 1)))"
    return F.expr(
        f"CASE WHEN {_is_valid_sql(a)} AND {_is_valid_sql(b)} THEN {distance_sql} END"
    )


def distance_m(a: Position, b: Position) -> Column:
    """Return the distance truncated to whole metres, as used in all radius comparisons."""
    return haversine_m(a, b).cast("int")


def is_within(a: Position, b: Position, radius_m: int) -> Column:
    """Check `distance_m(a, b) <= radius_m` without the expensive arcsine. Assumes valid positions."""
    threshold = (chord_m(radius_m + 1) / _EARTH_DIAMETER_M) ** 2 * (1 + 1e-14)
    while _EARTH_DIAMETER_M * math.asin(math.sqrt(min(threshold, 1))) >= radius_m + 1:
        threshold = math.nextafter(threshold, 0)
    return F.expr(f"{_haversine_sql(a, b)} <= {threshold}D")


def cell_index(coordinate_col: str, cells_per_degree: int = 100) -> Column:
    """Return the grid row index for a latitude or the grid column index for a longitude."""
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")


def to_cartesian(position: Position) -> Column:
    """Convert a position to Earth-centred x, y and z in metres, avoiding pole and antimeridian edge cases."""
    lat, lon = (f"radians({col_name})" for col_name in position)
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    return F.expr(
        f"struct({', '.join(f'{EARTH_RADIUS_M} * {component} AS {axis}' for axis, component in unit_vector.items())})"
    )


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    if arc_m <= 0:
        raise ValueError("a radius must not be negative")
    return _EARTH_DIAMETER_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def _is_valid_sql(position: Position) -> str:
    lat, lon = position
    return f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180"


def _haversine_sql(a: Position, b: Position) -> str:
    """Build SQL for the haversine of the central angle: 0 for identical points, 1 for antipodal points."""
    lat_term, lon_term = (
        f"pow(sin(radians({b_col} - {a_col}) / 2), 2)" for a_col, b_col in zip(a, b)
    )
    return f"{lat_term} + cos(radians({a.lat})) * cos(radians({b.lat})) * {lon_term}"
