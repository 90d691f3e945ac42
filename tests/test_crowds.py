"""Tests for data skew on one location, restaurant chain or client: results stay correct and partitions stay balanced."""

from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from nearcast import schemas
from nearcast.functions.times import DAY
from nearcast.models.recommendations import recommend
from nearcast.operators import hot_keys
from nearcast.operators.periods import build_overlap_join_sides
from nearcast.operators.radius_join import join_within_radius
from nearcast.plans.places import find_zone_overlaps
from tests.helpers import make_df, metres_between, collect_sorted


def get_partition_sizes(df):
    return [
        size for _, size in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    ]


def test_composite_hot_key_is_distributed_across_partitions(spark, scattered):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS a", "if(id % 3 = 0, 0, id % 49) AS b"
    )
    lookup_df = spark.range(50 * 49).selectExpr(
        "id div 49 AS a", "id % 49 AS b", "id AS value"
    )
    joined_df = hot_keys.HotKeys(skewed_df.groupBy("a", "b").count()).join(
        skewed_df, lookup_df, ["a", "b"], spread_by="id"
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, ["a", "b"])
    )
    assert max(get_partition_sizes(joined_df)) < 6_000


def test_hot_key_handling_does_not_change_recommendations(spark, monkeypatch):
    rng = Random(1)
    pairs = {
        (f"c{client}", f"r{client % 5}-{rng.randrange(12)}")
        for client in range(120)
        for _ in range(3)
    }
    pairs |= {(client, "chain") for client, _ in pairs if client < "c7"} | {
        ("c0", restaurant) for _, restaurant in pairs
    }
    subscriptions_df = make_df(spark, pairs, "client_id string, restaurant_id string")
    monkeypatch.setattr(hot_keys, "_NEVER_HOT", 10**6)
    baseline = collect_sorted(recommend(subscriptions_df))
    monkeypatch.setattr(hot_keys, "_NEVER_HOT", 3)
    assert (
        len(baseline) == 119 * 5
        and collect_sorted(recommend(subscriptions_df)) == baseline
    )


def test_radius_join_splits_skewed_cell_without_broadcast(spark, scattered, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    points_df = spark.range(120_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 800) / 10 lat", "0D lon"
    )
    sites_df = spark.range(800).selectExpr("id / 10 AS point_lat", "0D AS point_lon")
    partition_stats_df = (
        join_within_radius(points_df, sites_df, 1000)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("id"))
    )
    partition_sizes = [size for _, size, _ in collect_sorted(partition_stats_df)]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 12_000


def test_zone_overlaps_match_brute_force_for_any_period_length(spark):
    rng, campaigns = Random(2), {}
    for campaign_id in range(200):
        start = rng.randrange(-9, 9) * rng.choice(
            [1, 10**6, 2**10 * 10**6, DAY * 10**6, 10**15]
        )
        end = start + rng.choice(
            [-1, 0, 1, 10**6, 2**10 * 10**6, 3 * DAY * 10**6, 10**16]
        )
        campaigns[campaign_id] = (
            start,
            end,
            rng.choice([(0.0, 0.0), (0.0, 0.01), (0.0, 0.025)]),
        )
    expected = []
    for (a, (start_a, end_a, position_a)), (
        b,
        (start_b, end_b, position_b),
    ) in combinations(campaigns.items(), 2):
        start, end, distance = (
            max(start_a, start_b),
            min(end_a, end_b),
            metres_between(position_a, position_b),
        )
        if start < end and distance <= 2000:
            expected.append((a, b, distance, start, end))

    rows = [
        (campaign_id, "name", "text", start, end, *position)
        for campaign_id, (start, end, position) in campaigns.items()
    ]
    columns = [
        "campaign_a",
        "campaign_b",
        "distance",
        "unix_micros(overlap_start)",
        "unix_micros(overlap_end)",
    ]
    assert len(expected) > 500
    assert (
        sorted(
            collect_sorted(
                find_zone_overlaps(
                    make_df(spark, rows, schemas.PLACED_CAMPAIGN_SCHEMA)
                ),
                *columns,
            )
        )
        == expected
    )


def test_consecutive_periods_join_only_to_neighbours(spark):
    daily_periods_df = spark.range(5_000).selectExpr(
        f"timestamp_seconds(id * {DAY}) a", f"timestamp_seconds((id + 1) * {DAY}) b"
    )
    starts_df, spans_df = build_overlap_join_sides(daily_periods_df, "a", "b")
    assert starts_df.join(spans_df, "time_block").count() < 6 * 5_000
