"""Forecast the number of clients who will come near each campaign site.

A single site's daily counts are too sparse to show a pattern, but all sites share the same weekly
seasonality. So the total is forecast per weekday and allocated to sites by their share of recent traffic.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.times import utc_date
from nearcast.plans.proximity import (
    ZONE_RADIUS_M,
    join_nearby_sites,
    map_sites_to_campaigns,
)
from nearcast.scratch import materialize


def forecast_traffic(
    fixes: DataFrame,
    campaigns: DataFrame,
    start_date: date,
    horizon_days: int = 3,
    half_life_days: int = 28,
    radius_m: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Return predicted and actual distinct client counts per campaign and day, starting at `start_date`.

    The forecast uses all days before `start_date`, with weights that decay exponentially by `half_life_days`.
    """
    day, clients = F.col("day"), F.col("clients")
    dated_fixes = fixes.withColumn("day", utc_date("ping_time"))
    weight = F.pow(0.5, F.date_diff(F.lit(start_date), day) / half_life_days)
    traffic = materialize(
        join_nearby_sites(
            dated_fixes.where(day < start_date + timedelta(horizon_days)),
            campaigns,
            radius_m,
        )
        .groupBy("site_id", "day")
        .agg(F.count_distinct("client_id").alias("clients"))
    )
    history = traffic.where(day < start_date)
    daily_totals = history.groupBy("day").agg(
        F.sum(clients).cast("double").alias("clients")
    )

    def weighted_mean(total: Column) -> Column:
        # Also weight days by their traffic, so one with only a few stray pings is not mistaken for a quiet day.
        return F.try_divide(F.sum(weight * total * total), F.sum(weight * total))

    overall_mean = weighted_mean(clients)
    weighted_total = F.sum(weight * clients)
    weekday_means = [
        F.coalesce(
            weighted_mean(F.when(F.weekday(day) == weekday, clients)), overall_mean
        )
        for weekday in range(7)
    ]
    weekday_factors = daily_totals.agg(
        F.array(*[F.try_divide(mean, weighted_total) for mean in weekday_means])
    ).scalar()
    site_levels = history.groupBy("site_id").agg(F.sum(weight * clients).alias("level"))
    return (
        map_sites_to_campaigns(campaigns)
        .join(site_levels, "site_id", "left")
        .withColumn(
            "day",
            F.explode(
                F.array(
                    *[
                        F.lit(start_date + timedelta(offset))
                        for offset in range(horizon_days)
                    ]
                )
            ),
        )
        .join(traffic, ["site_id", "day"], "left")
        .select(
            "adv_campaign_id",
            day.alias("forecast_date"),
            F.zeroifnull(clients).alias("actual_clients"),
            F.zeroifnull(F.col("level") * F.get(weekday_factors, F.weekday(day))).alias(
                "predicted_clients"
            ),
        )
    )
