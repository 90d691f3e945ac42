"""Tests for geospatial operators against brute-force references, using locations worldwide."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT, SITE, distance_m
from nearcast.operators.linkage import find_spanning_edges
from nearcast.operators.nearest import find_nearest_sites
from nearcast.operators.radius_join import (
    anti_join_within_radius,
    join_within_radius,
    join_within_radius_tiled,
)
from tests.awkward import TOWNS, random_point_near, step
from tests.helpers import make_df, reference_components, metres_between, collect_sorted

INVALID_POSITIONS = [
    (None, 0.0),
    (0.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (90.0001, 0.0),
    (0.0, 360.0),
]


def make_random_points(seed, points_per_town, metres):
    rng = Random(seed)
    return [
        random_point_near(rng, town, metres)
        for town in [*TOWNS, (89.98, 179.9)]
        for _ in range(points_per_town)
    ]


def make_points_df(spark, points):
    return make_df(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "point long, lat double, lon double",
    )


def make_sites_df(spark, sites):
    schema = "site_id long, point_lat double, point_lon double"
    return make_df(spark, [(i, *site) for i, site in enumerate(sites)], schema)


def compute_pairwise_distances(points, sites):
    return [
        (i, j, metres_between(point, site))
        for i, point in enumerate(points)
        for j, site in enumerate(sites)
    ]


def test_known_distances(spark):
    expected = {
        (5, 5, 5, 5): 0,
        (0, 0, 1, 0): 111_194,
        (0, 179.999, 0, -179.999): 222,
        (90, 0, 90, 77): 0,
        (0, 0, 0, 180): 20_015_086,
        (12.34, 56.78, -12.34, -123.22): 20_015_086,
        (None, 0, 0, 0): None,
        (91, 0, 0, 0): None,
    }
    pairs_df = make_df(
        spark, expected, "lat double, lon double, point_lat double, point_lon double"
    )
    assert {
        row[:4]: row[4]
        for row in collect_sorted(
            pairs_df.withColumn("distance", distance_m(CLIENT, SITE))
        )
    } == expected


@pytest.mark.parametrize("metres", [0, 50, 1000, 400_000, 9_000_000, 25_000_000])
def test_radius_join_finds_every_pair_once(spark, metres):
    points = make_random_points(1, 30, 2 * metres + 2) + TOWNS
    sites = make_random_points(2, 8, 2 * metres + 2) + TOWNS
    joined_df = join_within_radius(
        make_points_df(spark, points + INVALID_POSITIONS),
        make_sites_df(spark, sites + INVALID_POSITIONS),
        metres,
    )
    expected = [
        pair for pair in compute_pairwise_distances(points, sites) if pair[2] <= metres
    ]
    assert collect_sorted(joined_df, "point", "site_id", "distance") == expected


def test_radius_join_truncates_distance_to_whole_metres(spark):
    points = [
        step(town, metres, bearing)
        for town in TOWNS
        for bearing in range(7)
        for metres in (1000.9999, 1001.0001)
    ]
    joined_df = join_within_radius(
        make_points_df(spark, points), make_sites_df(spark, TOWNS), 1000
    )
    assert collect_sorted(joined_df, "point", "distance") == [
        (i, 1000) for i in range(0, len(points), 2)
    ]


def test_left_and_anti_joins_return_unmatched_points(spark, scattered):
    points = make_random_points(3, 20, 2000)
    sites = make_random_points(4, 3, 2000)
    nearby_pairs = [
        (i, j)
        for i, j, distance in compute_pairwise_distances(points, sites)
        if distance <= 1000
    ]
    input_dfs = make_points_df(spark, points + INVALID_POSITIONS), make_sites_df(
        spark, sites
    )

    unmatched_rows = collect_sorted(
        join_within_radius(*input_dfs, 1000, how="left").where("site_id IS NULL"),
        "point",
    )
    assert {i for (i,) in unmatched_rows} == set(range(len(points))) - {
        i for i, _ in nearby_pairs
    }
    anti_join_rows = collect_sorted(
        anti_join_within_radius(*input_dfs, 1000, counts_if=F.expr("site_id % 2 = 0")),
        "point",
    )
    assert {i for (i,) in anti_join_rows} == set(range(len(points))) - {
        i for i, j in nearby_pairs if j % 2 == 0
    }


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark):
    rng = Random(5)
    dense_points = [random_point_near(rng, TOWNS[0], 5) for _ in range(1600)]
    pairs_df = join_within_radius_tiled(
        make_points_df(spark, dense_points), make_sites_df(spark, dense_points), 1000
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == len(dense_points) ** 2
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_radius_join_rejects_negative_radius(spark):
    with pytest.raises(ValueError, match="negative"):
        join_within_radius(
            make_points_df(spark, TOWNS), make_sites_df(spark, TOWNS), -1
        )


@pytest.mark.parametrize(
    ("sites", "leaf_sites"),
    [
        (
            make_random_points(6, 25, 3000)
            + [TOWNS[0]] * 40
            + make_random_points(7, 6, 2),
            4,
        ),
        ([(0.0, 180.0)], 64),
    ],
)
def test_finds_nearest_sites_at_any_distance(spark, sites, leaf_sites):
    points = (
        make_random_points(8, 12, 4000) + make_random_points(9, 8, 15_000_000) + TOWNS
    )
    expected = []
    for i, point in enumerate(points):
        ranked_sites = sorted(
            (metres_between(point, site), j) for j, site in enumerate(sites)
        )
        expected += [
            (i, rank, j, distance)
            for rank, (distance, j) in enumerate(ranked_sites[:3], start=1)
        ]
    input_dfs = make_points_df(spark, points + INVALID_POSITIONS), make_sites_df(
        spark, sites + INVALID_POSITIONS
    )
    assert (
        collect_sorted(
            find_nearest_sites(*input_dfs, "point", "site_id", 3, leaf_sites)
        )
        == expected
    )


@pytest.mark.parametrize("sparse_pairs", [4096, 1])
def test_spanning_edges_preserve_connected_components(spark, sparse_pairs):
    rng = Random(10)
    sites = [
        random_point_near(rng, centre, 250)
        for centre in make_random_points(11, 9, 4000)
        for _ in range(6)
    ]
    nodes = range(len(sites))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if metres_between(sites[a], sites[b]) <= 1000
    ]
    edges = set(
        collect_sorted(
            find_spanning_edges(
                make_sites_df(spark, sites + INVALID_POSITIONS), 1000, sparse_pairs
            )
        )
    )
    assert reference_components(nodes, edges) == reference_components(
        nodes, nearby_pairs
    )
    assert len(edges) < len(nearby_pairs) / 2
