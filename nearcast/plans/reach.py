"""Reach and audience overlap metrics for campaigns and restaurants."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import SITE
from nearcast.functions.times import utc_date
from nearcast.operators.max_coverage import greedy_max_coverage
from nearcast.operators.set_overlap import find_overlapping_sets
from nearcast.operators.tiled_join import tiled_join
from nearcast.plans.campaigns import deduplicate_subscribers
from nearcast.plans.pings import is_usable
from nearcast.plans.proximity import (
    ZONE_RADIUS_M,
    join_nearby_sites,
    expand_sites_to_campaigns,
    map_sites_to_campaigns,
)
from nearcast.scratch import materialize


def compute_reach_by_radius(
    fixes: DataFrame,
    campaigns: DataFrame,
    radii: Sequence[int] = (250, 500, 1000, 2000),
) -> DataFrame:
    """Count fixes and distinct clients per campaign and radius, using a single spatial join at the largest radius."""
    count_columns = [f"within_{radius}" for radius in radii]
    per_site = (
        join_nearby_sites(fixes, campaigns, max(radii))
        .groupBy(*SITE, "client_id")
        .agg(
            *[
                F.count_if(F.col("distance") <= radius).alias(name)
                for radius, name in zip(radii, count_columns)
            ]
        )
        .groupBy(*SITE)
        .agg(
            *[F.sum(name).alias(f"fixes_{name}") for name in count_columns],
            *[
                F.count_if(F.col(name) > 0).alias(f"clients_{name}")
                for name in count_columns
            ],
        )
    )
    radius_structs = [
        F.struct(
            F.lit(radius).alias("radius_m"),
            F.zeroifnull(f"fixes_{name}").alias("fixes"),
            F.zeroifnull(f"clients_{name}").alias("clients"),
        )
        for radius, name in zip(radii, count_columns)
    ]
    campaign_reach = campaigns.join(per_site, list(SITE), "left")
    return campaign_reach.select(
        F.col("id").alias("adv_campaign_id"), F.inline(F.array(*radius_structs))
    )


def compute_audience_overlap(
    fixes: DataFrame,
    campaigns: DataFrame,
    min_shared: int = 5,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Return pairs of campaigns whose zones were visited by at least `min_shared` of the same clients."""
    # Shuffling by cell co-locates a client's fixes at one location, so the task can deduplicate matches per site.
    matches = join_nearby_sites(fixes.hint("merge"), campaigns, metres)
    audiences = materialize(matches.select("site_id", "client_id").distinct())
    # Campaigns at the same site have identical audiences.
    self_pairs = (
        audiences.groupBy("site_id")
        .count()
        .where(F.col("count") >= min_shared)
        .select("site_id", "site_id", "count", F.lit(1.0))
    )
    site_pairs = find_overlapping_sets(audiences, min_shared).union(self_pairs)
    site_campaigns = map_sites_to_campaigns(campaigns)
    campaign_site_pairs = materialize(
        site_pairs.join(site_campaigns.toDF("set_a", "a"), "set_a")
    )
    return (
        tiled_join(campaign_site_pairs, site_campaigns.toDF("set_b", "b"), "set_b")
        .where((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("campaign_a"),
            F.greatest("a", "b").alias("campaign_b"),
            F.col("shared").alias("shared_clients"),
            "jaccard",
        )
    )


def select_max_reach_campaigns(
    fixes: DataFrame,
    campaigns: DataFrame,
    max_campaigns: int = 10,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Greedily select up to `max_campaigns` campaigns, maximizing incremental client reach at each step."""
    # `site_id` is the site's minimum campaign ID, which would also win the tie-break among its campaigns.
    picks = greedy_max_coverage(
        join_nearby_sites(fixes, campaigns, metres).select("site_id", "client_id"),
        max_campaigns,
    )
    gains = [pick.gain for pick in picks]
    report = {
        "pick": pa.array(range(1, len(picks) + 1), pa.int32()),
        "adv_campaign_id": pa.array([pick.set_id for pick in picks], pa.int64()),
        "new_clients": pa.array(gains, pa.int64()),
        "total_clients": pa.array(accumulate(gains), pa.int64()),
    }
    return fixes.sparkSession.createDataFrame(pa.table(report))


def build_daily_reach_sketches(
    pings: DataFrame, campaigns: DataFrame, metres: int = ZONE_RADIUS_M
) -> DataFrame:
    """Build a daily HyperLogLog sketch of the clients in each campaign's zone (at most 16 kB, about 1% error).

    Duplicates do not affect a sketch, so pings need no deduplication and adding a day is idempotent.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    visitors = join_nearby_sites(pings.where(is_usable()), campaigns, metres).select(
        "site_id",
        utc_date("ping_time").alias("ping_date"),
        F.xxhash64("client_id").alias("client"),
    )
    per_site = (
        visitors.distinct()
        .groupBy("site_id", "ping_date")
        .agg(F.hll_sketch_agg("client", 14).alias("clients_sketch"))
    )
    return expand_sites_to_campaigns(per_site, campaigns)


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per campaign and week (starting Monday). A null ID marks the all-campaign rollup."""
    weekday = F.weekday("ping_date")
    rollup_input = sketches.select(
        F.explode(F.array("adv_campaign_id", F.lit(None))).alias("adv_campaign_id"),
        F.date_sub("ping_date", weekday).alias("week_start"),
        F.call_function("shiftleft", F.lit(1), weekday).alias("day_bit"),
        "clients_sketch",
    )
    return rollup_input.groupBy("adv_campaign_id", "week_start").agg(
        F.bit_count(F.bit_or("day_bit")).alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("clients_sketch")).alias(
            "approx_clients"
        ),
    )


def find_similar_restaurants(
    subscribers: DataFrame, min_jaccard: float = 0.5, min_subscribers: int = 5
) -> DataFrame:
    """Find restaurant pairs with at least `min_subscribers` each and a subscriber similarity of at least `min_jaccard`."""
    audiences = deduplicate_subscribers(subscribers).select(
        "restaurant_id", "client_id"
    )
    pairs = find_overlapping_sets(
        audiences, min_jaccard=min_jaccard, min_size=min_subscribers
    )
    return pairs.toDF("restaurant_a", "restaurant_b", "shared_clients", "jaccard")
