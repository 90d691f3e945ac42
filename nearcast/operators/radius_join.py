"""Join points to the sites within a radius using an equi-join on grid cells.

The globe is divided into latitude bands one radius high, and each band into cells about one radius
wide, so bands near the poles have few cells. A point maps to one cell. A site is replicated to the
cells its circle intersects: about nine, and never more than twenty, at any latitude. The large side
is therefore never replicated, and the join produces no duplicate pairs.

There is no broadcast hint. Spark broadcasts the sites if they are small enough and otherwise
shuffles by cell, where adaptive query execution splits a skewed cell across several tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import (
    CLIENT,
    EARTH_RADIUS_M,
    SITE,
    distance_m,
    is_valid,
    is_within,
)
from nearcast.operators.tiled_join import tiled_join

# Widens the candidate search to allow for floating-point error at cell boundaries; the match radius is unchanged.
_MARGIN = 1.001


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: int, how: str = "inner"
) -> DataFrame:
    """Join each point (`lat`, `lon`) to every site (`point_lat`, `point_lon`) at a `distance` of `radius_m` or less.

    The distance is in whole metres. Rows with invalid coordinates are dropped. `points` may be a stream.
    With `how="left"`, unmatched points are kept with nulls in the site columns.
    """
    return (
        _Grid(radius_m)
        .join(points, sites, how)
        .withColumn("distance", distance_m(CLIENT, SITE))
    )


def join_within_radius_tiled(
    points: DataFrame, sites: DataFrame, radius_m: int, same: Sequence[str] = ()
) -> DataFrame:
    """Like `join_within_radius`, but handles cells that are skewed on both sides. Both inputs are read more than once.

    The columns in `same` are additional join keys and are dropped from the result.
    """
    grid = _Grid(radius_m)

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_cell", F.struct("_cell", *same)).drop(*same)

    candidates = tiled_join(
        with_join_key(grid.locate(points)), with_join_key(grid.cover(sites)), "_cell"
    ).drop("_cell")
    return candidates.where(grid.is_close()).withColumn(
        "distance", distance_m(CLIENT, SITE)
    )


def anti_join_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: int, counts_if: Column
) -> DataFrame:
    """Return the valid points with no site within `radius_m` that satisfies `counts_if`."""
    return _Grid(radius_m).join(points, sites, "left_anti", counts_if)


class _Grid:
    def __init__(self, radius_m: int):
        if radius_m < 0:
            raise ValueError("the radius must not be negative")
        self._metres = radius_m
        # Distances are truncated to whole metres, so anything below `radius_m + 1` still matches.
        self._reach = min(
            math.degrees((radius_m + 1) / EARTH_RADIUS_M) * _MARGIN, 180.0
        )
        self._bands = math.floor(180 / self._reach) + 1

    def join(
        self, points: DataFrame, sites: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        site_cells = self.cover(sites).withColumnRenamed("_cell", "_site_cell")
        join_conditions = [F.expr("_cell = _site_cell"), *conditions, self.is_close()]
        return (
            self.locate(points)
            .join(site_cells, join_conditions, how)
            .drop("_cell", "_site_cell")
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Return the valid points, each with its `_cell`."""
        band = self._band(CLIENT.lat)
        return points.where(is_valid(CLIENT)).selectExpr(
            "*", self._cell(band, self._slot(band, CLIENT.lon))
        )

    def cover(self, sites: DataFrame) -> DataFrame:
        """Explode each valid site into one row per `_cell` that its circle intersects."""
        lat, lon = SITE
        half_width = f"""CASE WHEN abs({lat}) + {self._reach * _MARGIN}D >= 90 THEN 180
            ELSE degrees(asin(sin(radians({self._reach}D)) / cos(radians({lat})))) END"""
        bands = f"sequence(greatest({self._band(lat)} - 1, 0), least({self._band(lat)} + 1, {self._bands - 1}))"
        west, east = (self._slot("_band", f"{lon} {sign} _half_width") for sign in "-+")
        slots = f"sequence({west}, least({east}, {west} + {self._slots('_band')} - 1))"
        return (
            sites.where(is_valid(SITE))
            .selectExpr(
                "*", f"{half_width} AS _half_width", f"explode({bands}) AS _band"
            )
            .selectExpr("*", f"explode({slots}) AS _slot")
            .selectExpr(
                "* EXCEPT (_half_width, _band, _slot)", self._cell("_band", "_slot")
            )
        )

    def is_close(self) -> Column:
        in_latitude_range = F.expr(f"abs({CLIENT.lat} - {SITE.lat}) <= {self._reach}D")
        return in_latitude_range & is_within(CLIENT, SITE, self._metres)

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) / {self._reach}D)"

    def _slots(self, band: str) -> str:
        """Return SQL for a band's cell count. A parabola approximates the cosine to keep it platform-independent."""
        return f"ceil(({band} + 0.5D) * ({self._bands} - 0.5D - {band}) * 8 / {self._bands})"

    def _slot(self, band: str, lon: str) -> str:
        return f"floor(({lon} + 180) / 360 * {self._slots(band)})"

    def _cell(self, band: str, slot: str) -> str:
        """Return SQL that packs band and slot into one cell id; slots wrap at the antimeridian."""
        return f"shiftleft({band}, 32) + pmod({slot}, greatest({self._slots(band)}, 1)) AS _cell"
