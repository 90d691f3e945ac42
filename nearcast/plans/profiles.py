"""Client profiles aggregated from all source tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT, cell_index
from nearcast.functions.times import epoch_day
from nearcast.plans.notifications import DELIVERY_KEY, SENT_AT

_COUNT_COLUMNS = ["active_days", "restaurants", "notified", "answered"]


def build_client_profiles(
    fixes: DataFrame, subscribers: DataFrame, feedback: DataFrame, replies: DataFrame
) -> DataFrame:
    """Build one row per client in any input: active days, most frequent cell, subscriptions, notifications, responses.

    Each table is pre-aggregated to one row per client, so a client with many rows does not cause
    task skew. Duplicate rows do not affect the result. `fixes` is scanned twice.
    """
    respondents = replies.select("client_id").distinct()
    partial_profiles = [
        _aggregate_activity(fixes),
        _get_most_frequent_cells(fixes),
        _count_subscriptions(subscribers),
        _count_responses(feedback, replies),
        respondents,
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_profiles
    ).where("client_id IS NOT NULL")
    return (
        combined.groupBy("client_id")
        .agg(*[F.max(name).alias(name) for name in combined.columns[1:]])
        .fillna(0, _COUNT_COLUMNS)
    )


def _aggregate_activity(fixes: DataFrame) -> DataFrame:
    active_days = F.count_distinct(epoch_day("ping_time")).alias("active_days")
    return fixes.groupBy("client_id").agg(
        active_days, F.max("ping_time").alias("last_seen_at")
    )


def _get_most_frequent_cells(fixes: DataFrame) -> DataFrame:
    """Return the grid cell with the most fixes per client, breaking ties by southernmost, then westernmost."""
    by_client_cell = fixes.groupBy(
        "client_id",
        cell_index(CLIENT.lat).alias("cell_y"),
        cell_index(CLIENT.lon).alias("cell_x"),
    )
    top_cell = F.min(F.struct(-F.col("count"), "cell_y", "cell_x")).alias("usual")
    return (
        by_client_cell.count()
        .groupBy("client_id")
        .agg(top_cell)
        .select("client_id", "usual.cell_y", "usual.cell_x")
    )


def _count_subscriptions(subscribers: DataFrame) -> DataFrame:
    return subscribers.groupBy("client_id").agg(
        F.count_distinct("restaurant_id").alias("restaurants")
    )


def _count_responses(feedback: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the campaigns each client was notified of, and how many of those have feedback in either table."""
    has_text = F.col("feedback").isNotNull().alias("has_text")
    return (
        feedback.select(*DELIVERY_KEY, has_text, SENT_AT)
        .union(replies.select(*DELIVERY_KEY, has_text, F.lit(None)))
        .groupBy(*DELIVERY_KEY)
        .agg(F.max(SENT_AT).alias(SENT_AT), F.max("has_text").alias("has_text"))
        .where(F.col(SENT_AT).isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("notified"),
            F.count_if("has_text").alias("answered"),
            F.max(SENT_AT).alias("last_notified"),
        )
    )
