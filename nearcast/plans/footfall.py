"""Footfall metrics: client traffic in each campaign's zone and at its door over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.geo import SITE
from nearcast.functions.times import HOUR, epoch_day, ceil_epoch_second, seconds_between
from nearcast.operators.periods import join_period_totals
from nearcast.operators.radius_join import join_within_radius
from nearcast.plans.proximity import (
    MAX_PERIODS_PER_SITE,
    ZONE_RADIUS_M,
    join_nearby_sites,
    expand_sites_to_campaigns,
    get_campaign_locations,
    split_skewed_sites,
)
from nearcast.scratch import materialize

_LAUNCH_KEY = [*SITE, "launched"]
_COUNT_COLUMNS = ("clients_before", "clients_after", "new_clients")


def footfall_lift(
    fixes: DataFrame,
    campaigns: DataFrame,
    hours: int = 72,
    metres: int = ZONE_RADIUS_M,
    most_tried: int = MAX_PERIODS_PER_SITE,
) -> DataFrame:
    """Compare distinct client counts in each campaign's zone for the `hours` before and after its launch."""
    launches = (
        get_campaign_locations(campaigns, "start_time")
        .withColumn("launched", ceil_epoch_second("start_time"))
        .dropna()
    )
    fixes = fixes.withColumn("seen", F.unix_seconds("ping_time"))
    window_seconds = hours * HOUR
    non_skewed, skewed = split_skewed_sites(
        launches.select(*_LAUNCH_KEY).distinct(), most_tried
    )
    if skewed is None:
        counts = _count_by_pairwise_join(fixes, non_skewed, window_seconds, metres)
    else:
        fixes = materialize(fixes)
        counts = _count_by_pairwise_join(
            fixes, non_skewed, window_seconds, metres
        ).union(_count_by_period_lookup(fixes, skewed, window_seconds, metres))
    footfall = counts.groupBy(*_LAUNCH_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    per_campaign = (
        launches.join(footfall, _LAUNCH_KEY, "left")
        .select("adv_campaign_id", *_COUNT_COLUMNS)
        .fillna(0)
    )
    return per_campaign.withColumn(
        "lift", F.try_divide("clients_after", "clients_before")
    )


def _count_by_pairwise_join(
    fixes: DataFrame, launches: DataFrame, window_seconds: int, metres: int
) -> DataFrame:
    """Return a row of 0/1 indicators for each launch and each client seen within its time window."""
    seen_before = F.expr("max(int(seen < launched))")
    seen_after = F.expr("max(int(seen >= launched))")
    return (
        join_within_radius(fixes, launches, metres)
        .where(
            f"seen >= launched - {window_seconds} AND seen < launched + {window_seconds}"
        )
        .groupBy(*_LAUNCH_KEY, "client_id")
        .agg(
            *[
                indicator.alias(name)
                for name, indicator in zip(
                    _COUNT_COLUMNS, (seen_before, seen_after, 1 - seen_before)
                )
            ]
        )
        .drop("client_id")
    )


def _count_by_period_lookup(
    fixes: DataFrame, launches: DataFrame, window_seconds: int, metres: int
) -> DataFrame:
    """Compute partial counts for each launch without a pairwise join of launches and clients.

    A client's fixes at a site are converted to the periods in which a launch would count that client.
    Adjacent periods are trimmed so they do not overlap, which prevents double counting.
    """
    client_window = Window.partitionBy(*SITE, "client_id").orderBy("earliest")
    periods = (
        join_within_radius(fixes, launches.select(*SITE).distinct(), metres)
        .groupBy(*SITE, "client_id", F.floor(F.col("seen") / window_seconds))
        .agg(F.min("seen").alias("earliest"), F.max("seen").alias("latest"))
        .withColumns(
            {
                "previous": F.lag("latest").over(client_window),
                "next": F.lead("earliest").over(client_window),
            }
        )
        .selectExpr(
            *SITE,
            f"""stack(3,
                'clients_before', earliest + 1,                                       least(latest + {window_seconds}, next),
                'clients_after',  greatest(earliest - {window_seconds}, previous) + 1,          latest,
                'new_clients',    greatest(earliest - {window_seconds}, previous + {window_seconds}) + 1, earliest
            ) AS (counts_as, first_second, last_second)""",
        )
    )
    aggregations = [
        F.count_if(F.col("counts_as") == name).alias(name) for name in _COUNT_COLUMNS
    ]
    return join_period_totals(launches, periods, SITE, F.col("launched"), aggregations)


def walk_ins(
    fixes: DataFrame,
    campaigns: DataFrame,
    door_metres: int = 100,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Compute how often clients in a campaign's zone go on to reach its door on the same UTC day.

    An *approach* is a client-day whose first fix in the zone is more than `door_metres` from the site.
    It is a *walk-in* if a later fix that day is within that distance. Campaigns with no approaches are omitted.
    """
    door_ping_time = F.when(F.col("distance") <= door_metres, F.col("ping_time"))
    per_site = (
        join_nearby_sites(fixes, campaigns, metres)
        .groupBy("site_id", "client_id", epoch_day("ping_time"))
        .agg(
            seconds_between(F.min("ping_time"), F.min(door_ping_time)).alias("seconds")
        )
        .where("seconds IS DISTINCT FROM 0")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("approaches"),
            F.count("seconds").alias("walk_ins"),
            (F.count("seconds") / F.count("*")).alias("walk_in_rate"),
            F.avg("seconds").alias("mean_seconds_to_door"),
        )
    )
    return expand_sites_to_campaigns(per_site, campaigns)


def aggregate_traffic_by_window(
    fixes: DataFrame,
    campaigns: DataFrame,
    window_seconds: int,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Compute fix count, distinct clients and minimum distance per campaign and epoch-aligned tumbling window."""
    window_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("ping_time") / window_seconds) * window_seconds
    ).alias("window_start")
    per_site = (
        join_nearby_sites(fixes, campaigns, metres)
        .groupBy("site_id", window_start)
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("client_id").alias("clients"),
            F.min("distance").alias("min_distance"),
        )
    )
    return expand_sites_to_campaigns(per_site, campaigns)
