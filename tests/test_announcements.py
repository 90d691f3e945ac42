"""Tests for platform-wide announcements, which store every message-subscriber pair compactly."""

from nearcast.plans.notifications import match_all_subscribers
from tests.helpers import collect_sorted


def test_matches_cross_join_with_duplicates_and_nulls_on_both_sides(spark, scattered):
    messages_df = spark.range(3).selectExpr(
        "0 AS msg_partition",
        "id % 2 AS msg_offset",
        "string(null) AS adv_campaign_id",
        "'r' AS restaurant_id",
    )
    subscribers_df = spark.range(700, numPartitions=2).selectExpr(
        "string(nullif(id % 300, 0)) AS client_id",
        "string(nullif(id % 3, 0)) AS restaurant_id",
    )
    expected_df = messages_df.crossJoin(
        subscribers_df.withColumnRenamed("restaurant_id", "subscribed_restaurant_id")
    )
    assert collect_sorted(
        match_all_subscribers(messages_df, subscribers_df)
    ) == collect_sorted(expected_df)
