"""Edges for single-linkage clustering of sites, avoiding all-pairs comparison in dense areas.

Sites are grouped into cubes small enough that all sites in a cube are within the distance threshold.
One edge is then enough to connect two neighbouring cubes. It can usually be confirmed or ruled out
from each cube's representative site and bounding box. Only unresolved cube pairs are searched
further: site by site if they are sparse, otherwise by subdividing them.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import (
    CLIENT,
    SITE,
    to_cartesian,
    chord_m,
    is_valid,
    is_within,
)
from nearcast.operators.boxes import bounding_box, cube, min_box_distance
from nearcast.operators.radius_join import join_within_radius
from nearcast.scratch import materialize

# Each level divides the cube edge length by eight; the last is far below a millimetre.
_LEVELS = 9


def find_spanning_edges(
    sites: DataFrame, radius_m: int, max_comparisons: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) between `site_id`s that give the same components as all pairs within `radius_m`.

    Two cubes are compared site by site if that takes at most `max_comparisons` comparisons.
    """
    cube_sizes = [
        chord_m(radius_m + 0.5) / math.sqrt(3) / 8**level for level in range(_LEVELS)
    ]
    valid_sites = sites.where(is_valid(SITE)).select(
        "site_id", *SITE, to_cartesian(SITE).alias("xyz")
    )
    in_radius = is_within(CLIENT, SITE, radius_m)

    def cube_key(level: int) -> Column:
        return cube("xyz", cube_sizes[level])

    root_cubes = materialize(_aggregate_cubes(valid_sites, cube_key(0), cube_key(0)))
    edge_dfs = [
        valid_sites.select(F.col("site_id").alias("a"), cube_key(0).alias("cube"))
        .join(root_cubes, "cube")
        .select("a", "site_id")
    ]
    pairs = (
        join_within_radius(
            _alias_pair_side(root_cubes, "a"),
            _alias_pair_side(root_cubes, "b"),
            3 * (radius_m + 1),
        )
        .withColumnsRenamed({"site_id_a": "a", "site_id_b": "b"})
        .where(F.col("a") < F.col("b"))
    )
    for level in range(_LEVELS):
        is_sparse = (F.col("sites_a") <= max_comparisons / F.col("sites_b")) | F.lit(
            level == _LEVELS - 1
        )
        pairs = materialize(
            pairs.where(
                min_box_distance("box_a", "box_b") <= chord_m(radius_m + 1) + 1e-6
            ).select(
                "a",
                "b",
                F.col("cube_a").alias("parent_a"),
                F.col("cube_b").alias("parent_b"),
                in_radius.alias("linked"),
                is_sparse.alias("sparse"),
            )
        )
        linked_pairs = pairs.where("linked").select("a", "b").distinct()
        unresolved_pairs = pairs.where(~F.col("linked")).join(
            linked_pairs, ["a", "b"], "left_anti"
        )
        cube_sites = valid_sites.select(*SITE, cube_key(level).alias("parent"))
        edge_dfs += [
            linked_pairs,
            _expand_pairs(unresolved_pairs.where("sparse"), cube_sites)
            .where(in_radius)
            .select("a", "b"),
        ]
        dense_pairs = unresolved_pairs.where(~F.col("sparse"))
        if dense_pairs.isEmpty():
            break
        pairs = _expand_pairs(
            dense_pairs,
            _aggregate_cubes(valid_sites, cube_key(level), cube_key(level + 1)),
        )
    return reduce(DataFrame.union, edge_dfs).toDF("a", "b")


def _aggregate_cubes(
    sites: DataFrame, parent_key: Column, cube_key: Column
) -> DataFrame:
    """Return each cube's site count, bounding box, and the id and position of its lowest-id site."""
    return sites.groupBy(parent_key.alias("parent"), cube_key.alias("cube")).agg(
        F.min("site_id").alias("site_id"),
        *[F.min_by(coordinate, "site_id").alias(coordinate) for coordinate in SITE],
        bounding_box("xyz").alias("box"),
        F.count("*").alias("sites"),
    )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename the columns for one side of a self-join; side 'a' uses the client coordinate names."""
    coordinate_names = dict(zip(SITE, CLIENT if side == "a" else SITE))
    return df.toDF(
        *[coordinate_names.get(name, f"{name}_{side}") for name in df.columns]
    )


def _expand_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    parents = pairs.select("a", "b", "parent_a", "parent_b")
    return parents.join(_alias_pair_side(children, "a"), "parent_a").join(
        _alias_pair_side(children, "b"), "parent_b"
    )
