"""Match clients to nearby campaigns.

`campaigns` is always the table of location-based campaigns. A campaign's *zone* is the circle around
its location. A *site* is a distinct location. Purely spatial results are computed once per site and
then expanded to its campaigns, so co-located campaigns add no matching cost. Time-dependent matching
checks each fix against all of a site's periods, unless the site is *skewed* (has too many periods).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.geo import SITE, is_valid
from nearcast.functions.times import (
    clock,
    ceil_epoch_second,
    seconds_between,
    strictly_between,
    utc_date,
)
from nearcast.operators.dedup import first_per_key
from nearcast.operators.nearest import find_nearest_sites
from nearcast.operators.periods import join_period_totals
from nearcast.operators.radius_join import anti_join_within_radius, join_within_radius
from nearcast.plans.pings import PING_KEY
from nearcast.schemas import ARRIVAL_ORDER, PLACED_CAMPAIGN_SCHEMA
from nearcast.scratch import materialize

ZONE_RADIUS_M = 1000
CLIENT_PREFIX_LENGTH = 6
AD_DEDUP_KEY = ["client_id", "adv_campaign_id"]

# Above this many periods per site, a timestamp lookup is cheaper than scanning every period.
MAX_PERIODS_PER_SITE = 64


def get_campaign_locations(campaigns: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `adv_campaign_id` and coordinates for campaigns with a valid location."""
    return campaigns.where(is_valid(SITE)).select(
        F.col("id").alias("adv_campaign_id"), *SITE, *extra_columns
    )


def sites(campaigns: DataFrame) -> DataFrame:
    """Return the distinct valid locations, using the minimum campaign ID at each as its `site_id`."""
    return (
        get_campaign_locations(campaigns)
        .groupBy(*SITE)
        .agg(F.min("adv_campaign_id").alias("site_id"))
    )


def map_sites_to_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the one-to-many mapping from `site_id` to `adv_campaign_id`."""
    return (
        get_campaign_locations(campaigns)
        .join(sites(campaigns), list(SITE))
        .select("site_id", "adv_campaign_id")
    )


def join_nearby_sites(
    fixes: DataFrame, campaigns: DataFrame, metres: int = ZONE_RADIUS_M
) -> DataFrame:
    """Join each fix to every site within `metres`, adding `site_id` and `distance`."""
    return join_within_radius(fixes, sites(campaigns), metres)


def expand_sites_to_campaigns(per_site: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Expand each row to one per campaign at its site, replacing `site_id` with `adv_campaign_id`."""
    columns = [
        "adv_campaign_id" if name == "site_id" else name for name in per_site.columns
    ]
    return per_site.join(map_sites_to_campaigns(campaigns), "site_id").select(*columns)


def split_skewed_sites(
    periods: DataFrame, most_tried: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split periods into those of sites with at most `most_tried` periods and those of skewed sites (None if absent)."""
    period_counts = periods.groupBy(*SITE).count()
    skewed_sites = period_counts.where(F.col("count") > most_tried).select(*SITE)
    if skewed_sites.isEmpty():
        return periods, None
    return periods.join(skewed_sites, list(SITE), "left_anti"), periods.join(
        skewed_sites, list(SITE)
    )


def is_running(timestamp: Column) -> Column:
    return strictly_between(timestamp, F.col("start_time"), F.col("end_time"))


def client_prefix(length: int | None = CLIENT_PREFIX_LENGTH) -> Column:
    """Return the client ID prefix used for ad targeting, or the full ID if `length` is None."""
    return F.col("client_id") if length is None else F.substring("client_id", 1, length)


def get_closest_matches(
    pings: DataFrame, campaigns: DataFrame, metres: int, prefix_length: int | None
) -> DataFrame:
    """Return the minimum `distance` per client ID prefix and matched campaign."""
    by_client_site = join_nearby_sites(pings, campaigns, metres).groupBy(
        client_prefix(prefix_length).alias("client_id"), "site_id"
    )
    return expand_sites_to_campaigns(
        by_client_site.agg(F.min("distance").alias("distance")), campaigns
    )


def get_earliest_matches(
    pings: DataFrame, campaigns: DataFrame, metres: int, prefix_length: int | None
) -> DataFrame:
    """Return the first match to arrive per client ID prefix and campaign, with its `distance` and arrival order."""
    columns = [
        client_prefix(prefix_length).alias("client_id"),
        "site_id",
        "distance",
        *ARRIVAL_ORDER,
    ]
    matches = join_nearby_sites(pings, campaigns, metres).select(*columns)
    return expand_sites_to_campaigns(
        first_per_key(matches, ["client_id", "site_id"], ARRIVAL_ORDER), campaigns
    )


def get_match_spans(
    fixes: DataFrame,
    campaigns: DataFrame,
    window_seconds: int,
    metres: int,
    prefix_length: int | None,
) -> DataFrame:
    """Return first and last match times (`matched_at`, `last_at`) per client ID prefix, campaign and tumbling window."""
    window_index = F.floor(F.unix_seconds("ping_time") / window_seconds)
    per_site = (
        join_nearby_sites(fixes, campaigns, metres)
        .groupBy(
            client_prefix(prefix_length).alias("client_id"), "site_id", window_index
        )
        .agg(
            F.min(F.struct("ping_time", "distance")).alias("first"),
            F.max("ping_time").alias("last_at"),
        )
        .select(
            "client_id",
            "site_id",
            "first.distance",
            F.col("first.ping_time").alias("matched_at"),
            "last_at",
        )
    )
    return expand_sites_to_campaigns(per_site, campaigns)


def filter_matches_after_gap(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Keep each client-campaign pair's first match and those at least `gap_seconds` after the previous one.

    Within a `get_match_spans` window of that length, only the first match can qualify.
    """
    gap = seconds_between(
        F.lag("last_at").over(Window.partitionBy(*AD_DEDUP_KEY).orderBy("last_at")),
        "matched_at",
    )
    return (
        spans.withColumn("absence", gap)
        .where(
            f"matched_at IS NOT NULL AND (absence IS NULL OR absence >= {gap_seconds})"
        )
        .select(*AD_DEDUP_KEY, "distance", "matched_at")
    )


def build_advertisements(matches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Enrich each match with its campaign's columns. Any extra match columns come last."""
    campaign_details = campaigns.select(
        *[
            F.col(name).alias(f"adv_campaign_{name}")
            for name in PLACED_CAMPAIGN_SCHEMA.names
        ]
    )
    columns = dict.fromkeys(
        ["client_id", "distance", *campaign_details.columns, *matches.columns]
    )
    return matches.join(campaign_details, "adv_campaign_id").select(*columns)


def summarize_daily_deliveries(delivery_log: DataFrame) -> DataFrame:
    """Compute ads served, mean distance and the running total of ads per campaign and UTC date."""
    return (
        delivery_log.groupBy(
            "adv_campaign_id", utc_date("served_at").alias("served_date")
        )
        .agg(F.count("*").alias("ads"), F.avg("distance").alias("mean_distance"))
        .withColumn(
            "total_ads",
            F.sum("ads").over(
                Window.partitionBy("adv_campaign_id").orderBy("served_date")
            ),
        )
    )


def summarize_client_matches(
    fixes: DataFrame, campaigns: DataFrame, metres: int = ZONE_RADIUS_M
) -> DataFrame:
    """Return the first match's time and distance, and the number of matching fixes, per client and campaign."""
    per_site = (
        join_nearby_sites(fixes, campaigns, metres)
        .groupBy("client_id", "site_id")
        .agg(
            F.min("ping_time").alias("matched_at"),
            F.min_by("distance", "ping_time").alias("distance"),
            F.count("*").alias("fixes"),
        )
    )
    return expand_sites_to_campaigns(per_site, campaigns)


def best_running_campaign(
    fixes: DataFrame,
    campaigns: DataFrame,
    metres: int = ZONE_RADIUS_M,
    most_tried: int = MAX_PERIODS_PER_SITE,
) -> DataFrame:
    """For each fix in a running campaign's zone, return the nearest such campaign and the `eligible` campaign count."""
    columns = ["client_id", "ping_time", "adv_campaign_id", "distance", "eligible"]
    regular_periods, skewed_periods = split_skewed_sites(
        _aggregate_campaign_periods(campaigns), most_tried
    )
    matches = (
        join_within_radius(fixes, regular_periods, metres)
        .where(is_running(F.col("ping_time")))
        .select(*columns)
    )
    if skewed_periods is not None:
        matches = matches.union(
            _join_active_periods(fixes, skewed_periods, metres).select(*columns)
        )
    return first_per_key(
        matches,
        PING_KEY,
        ["distance", "adv_campaign_id"],
        F.sum("eligible").alias("eligible"),
    )


def uncovered_fixes(
    fixes: DataFrame,
    campaigns: DataFrame,
    metres: int = ZONE_RADIUS_M,
    most_tried: int = MAX_PERIODS_PER_SITE,
) -> DataFrame:
    """Return the fixes outside every running campaign's zone."""
    regular_periods, skewed_periods = split_skewed_sites(
        _aggregate_campaign_periods(campaigns), most_tried
    )
    unmatched = anti_join_within_radius(
        fixes, regular_periods, metres, counts_if=is_running(F.col("ping_time"))
    )
    if skewed_periods is not None:
        unmatched = unmatched.join(
            _join_active_periods(unmatched, skewed_periods, metres),
            list(PING_KEY),
            "left_anti",
        )
    return unmatched.select(*fixes.columns)


def _aggregate_campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return the minimum campaign ID and the `eligible` campaign count per site and period."""
    return (
        get_campaign_locations(campaigns, "start_time", "end_time")
        .where("start_time < end_time")
        .groupBy(*SITE, "start_time", "end_time")
        .agg(
            F.min("adv_campaign_id").alias("adv_campaign_id"),
            F.count("*").alias("eligible"),
        )
    )


def _join_active_periods(
    fixes: DataFrame, campaign_periods: DataFrame, metres: int
) -> DataFrame:
    """Join each fix to the nearby campaign periods active at its time, pre-aggregated to a few rows per site."""
    periods = campaign_periods.withColumns(
        {
            "first_second": F.unix_seconds("start_time") + 1,
            "last_second": ceil_epoch_second("end_time") - 1,
        }
    )
    aggregations = [
        F.min("adv_campaign_id").alias("adv_campaign_id"),
        F.sum("eligible").alias("eligible"),
    ]
    site_matches = join_within_radius(
        fixes, campaign_periods.select(*SITE).distinct(), metres
    )
    return join_period_totals(
        site_matches, periods, SITE, F.unix_seconds("ping_time"), aggregations
    )


def find_nearest_running_campaigns(
    positions: DataFrame, campaigns: DataFrame, now: int, k: int = 3
) -> DataFrame:
    """Find the `k` nearest campaigns running at `now`, with no distance limit. Expects one position per client."""
    running_campaigns = get_campaign_locations(campaigns.where(is_running(clock(now))))
    return find_nearest_sites(
        positions, running_campaigns, "client_id", "adv_campaign_id", k
    )


def find_prefix_collisions(
    fixes: DataFrame,
    campaigns: DataFrame,
    metres: int = ZONE_RADIUS_M,
    prefix_length: int = CLIENT_PREFIX_LENGTH,
) -> DataFrame:
    """Find ID prefixes shared by multiple clients, and count the ads lost to those collisions."""
    campaign_counts = (
        get_campaign_locations(campaigns)
        .groupBy(*SITE)
        .agg(F.count("*").alias("campaigns"))
    )
    client_sites = materialize(
        join_within_radius(fixes, campaign_counts, metres, how="left")
        .select(
            client_prefix(prefix_length).alias("client_prefix"),
            "client_id",
            *SITE,
            "campaigns",
        )
        .distinct()
    )
    collisions = (
        client_sites.groupBy("client_prefix")
        .agg(F.count_distinct("client_id").alias("clients"))
        .where("clients > 1")
    )
    match_counts = (
        client_sites.groupBy("client_prefix", *SITE, "campaigns")
        .agg(F.count("*").alias("visitors"))
        .groupBy("client_prefix")
        .agg(
            F.sum(F.col("visitors") * F.col("campaigns")).alias("matches"),
            F.sum((F.col("visitors") - 1) * F.col("campaigns")).alias("lost_matches"),
        )
    )
    return collisions.join(match_counts, "client_prefix").fillna(0)
