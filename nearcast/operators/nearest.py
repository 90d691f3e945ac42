"""Exact k-nearest-neighbour join from points to sites, with no distance limit.

Points and sites are both grouped into cubes. Once the site cubes nearest to a point cube contain
k sites, every site cube that lies entirely beyond them is pruned. The remaining pairs are
subdivided repeatedly until each point has only a few candidate sites. Points far from any site
cost no more than points in dense areas.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT, SITE, to_cartesian, distance_m, is_valid
from nearcast.operators.boxes import (
    bounding_box,
    cube,
    max_box_distance,
    min_box_distance,
)
from nearcast.operators.dedup import top_n_per_key
from nearcast.scratch import materialize

# Cube edge lengths in metres. The Earth's surface intersects fewer than a thousand cubes of size 2**20.
_OCTANT_EDGE = 2**23
_CUBE_EDGES_M = (2**20, 2**16, 2**12, 2**9, 2**6, 2**3, 1)

# A site up to a metre farther away can tie after truncation to whole metres and rank first by id.
_TIE_TOLERANCE_M = 1.5


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_id: str,
    k: int,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each point's `k` nearest sites, ranked in `choice` by whole-metre `distance`, then id.

    Cubes are subdivided until none has more than `leaf_size` sites; this affects performance, not the result.
    """
    # Among sites with identical coordinates, only the k lowest ids can be selected.
    eligible_sites = top_n_per_key(
        sites.where(is_valid(SITE)), SITE, [site_id], k, "_rank"
    )
    sites = materialize(
        eligible_sites.select(site_id, *SITE, to_cartesian(SITE).alias("xyz"))
    )
    points = materialize(
        points.where(is_valid(CLIENT)).select(
            point_id, *CLIENT, to_cartesian(CLIENT).alias("xyz")
        )
    )

    pairs = _build_octant_pairs(points.sparkSession)
    parent_key = cube("xyz", _OCTANT_EDGE)
    for cube_size in _select_cube_edges(sites, leaf_size):
        expanded = pairs.join(
            _aggregate_cubes(sites, "site", parent_key, cube_size), "site_parent"
        )
        pairs = _prune_distant_cubes(
            expanded.join(
                _aggregate_cubes(points, "point", parent_key, cube_size), "point_parent"
            ),
            k,
        )
        parent_key = cube("xyz", cube_size)

    candidates = (
        pairs.join(
            sites.select(site_id, *SITE, parent_key.alias("site_parent")), "site_parent"
        )
        .join(
            points.select(point_id, *CLIENT, parent_key.alias("point_parent")),
            "point_parent",
        )
        .select(point_id, site_id, distance_m(CLIENT, SITE).alias("distance"))
    )
    nearest = top_n_per_key(candidates, [point_id], ["distance", site_id], k, "choice")
    return nearest.select(point_id, "choice", site_id, "distance")


def _build_octant_pairs(spark: SparkSession) -> DataFrame:
    """Return all 64 pairs of the Earth's eight octants as the initial search candidates."""

    def octant_expr(first_bit: int) -> str:
        signs = [
            f"-bigint(bit_get(id, {first_bit + i})) AS {axis}"
            for i, axis in enumerate("xyz")
        ]
        return f"struct({', '.join(signs)})"

    return spark.range(64, numPartitions=1).selectExpr(
        f"{octant_expr(0)} AS point_parent", f"{octant_expr(3)} AS site_parent"
    )


def _select_cube_edges(sites: DataFrame, leaf_size: int) -> tuple[int, ...]:
    """Return the cube edge lengths down to the first at which no cube has more than `leaf_size` sites."""
    num_dense_levels = (
        sites.select(
            F.posexplode(
                F.array(*[cube("xyz", cube_size) for cube_size in _CUBE_EDGES_M])
            ).alias("level", "cube")
        )
        .groupBy("level", "cube")
        .count()
        .agg(
            F.coalesce(
                F.max(F.when(F.col("count") > leaf_size, F.col("level") + 1)), F.lit(0)
            )
        )
        .first()[0]
    )
    return _CUBE_EDGES_M[: num_dense_levels + 1]


def _aggregate_cubes(
    df: DataFrame, side: str, parent_key: Column, cube_size: int
) -> DataFrame:
    return df.groupBy(
        parent_key.alias(f"{side}_parent"), cube("xyz", cube_size).alias(f"{side}_cube")
    ).agg(bounding_box("xyz").alias(f"{side}_box"), F.count("*").alias(f"{side}s"))


def _prune_distant_cubes(pairs: DataFrame, k: int) -> DataFrame:
    """Drop site cubes whose minimum distance exceeds the upper bound on the distance to the `k`-th nearest site."""
    point_cube_window = Window.partitionBy("point_cube")
    has_k_sites = F.sum("sites").over(point_cube_window.orderBy("far")) >= k
    return (
        pairs.select(
            "point_cube",
            "site_cube",
            "sites",
            min_box_distance("point_box", "site_box").alias("near"),
            max_box_distance("point_box", "site_box").alias("far"),
        )
        .withColumn(
            "certain", F.when(has_k_sites, F.col("far")).otherwise(float("inf"))
        )
        .withColumn("certain", F.min("certain").over(point_cube_window))
        .where(F.col("near") <= F.col("certain") + _TIE_TOLERANCE_M)
        .select(
            F.col("point_cube").alias("point_parent"),
            F.col("site_cube").alias("site_parent"),
        )
    )
