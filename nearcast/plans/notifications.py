"""Match campaigns to subscribers and format the resulting notifications."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.messages import DECODE_ERROR, decode_utf8
from nearcast.functions.times import MAX_EPOCH_SECONDS, ceil_epoch_second
from nearcast.operators.decode import enforce_schema, decode_json
from nearcast.operators.dedup import first_per_key, last_per_key, top_n_per_key
from nearcast.operators.tiled_join import tiled_join
from nearcast.operators.timelines import with_next_event
from nearcast.plans.campaigns import (
    END,
    START_COLUMN,
    VERSION_ORDER,
    filter_active,
    get_initial_periods,
    filter_complete,
    get_latest_periods,
    deduplicate_subscribers,
)
from nearcast.schemas import (
    ARRIVAL_ORDER,
    FEEDBACK_ROW_SCHEMA,
    NOTIFICATION_SCHEMA,
    RECORD_ID_COLUMNS,
    SUBSCRIBER_SCHEMA,
)
from nearcast.scratch import materialize

SENT_AT = "trigger_datetime_created"
DELIVERY_KEY = ["adv_campaign_id", "client_id"]
_OFFER_KEY = ["adv_campaign_id", "restaurant_id"]
_BUNDLE_ROWS = 256


def select_sendable_offers(messages: DataFrame, now: int | Column) -> DataFrame:
    """Return complete messages that are active at `now` (epoch seconds), with `now` as their send time."""
    return filter_active(filter_complete(messages), now).withColumn(
        SENT_AT, F.lit(now).cast("int")
    )


def filter_recipients(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Keep subscriber rows whose restaurant has an offer."""
    restaurants = offers.select("restaurant_id").distinct()
    return subscribers.join(restaurants, "restaurant_id", "left_semi").select(
        *SUBSCRIBER_SCHEMA.names
    )


def match_subscribers(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build one notification per offer and subscriber row of its restaurant, preserving duplicates on both sides."""
    valid_subscribers = subscribers.select("client_id", "restaurant_id").dropna()
    return tiled_join(offers, valid_subscribers, "restaurant_id").select(
        *NOTIFICATION_SCHEMA.names
    )


def match_all_subscribers(messages: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Cross join messages with subscriber rows, as for a platform-wide announcement.

    The Cartesian product is computed in evenly sized tiles, so neither side has to fit on one
    executor. Rows are bundled into arrays before the join, so consecutive messages repeat the same
    short run of subscribers, which compresses very well in columnar files.
    """
    announcements = messages.select(
        *RECORD_ID_COLUMNS, "adv_campaign_id", "restaurant_id"
    )
    recipients = subscribers.select(
        "client_id", F.col("restaurant_id").alias("subscribed_restaurant_id")
    )
    join_inputs = _bundle_rows(announcements, "announcements"), _bundle_rows(
        recipients, "recipients"
    )
    bundle_pairs = tiled_join(*join_inputs, "everyone", small_result=1)
    return bundle_pairs.select(F.inline("announcements"), "recipients").select(
        *announcements.columns, F.inline("recipients")
    )


def _bundle_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Pack all rows, including duplicates, into arrays of at most `_BUNDLE_ROWS` with the constant join key `everyone`."""
    # Sort first so that bundle assignment is deterministic across task retries.
    numbered = df.sortWithinPartitions(*df.columns).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    bundle = F.collect_list(F.struct(*df.columns)).alias(output_col)
    bundles = numbered.groupBy(F.expr(f"_row div {_BUNDLE_ROWS}")).agg(bundle)
    # Spark would optimize away a literal join key and then reshuffle the tiles into fewer tasks.
    return bundles.select(output_col, (F.size(output_col) > 0).alias("everyone"))


def to_feedback_rows(notifications: DataFrame) -> DataFrame:
    """Convert notifications to feedback table rows with null `feedback`, enforcing the table's schema."""
    return enforce_schema(
        notifications.withColumn("feedback", F.lit(None).cast("string")),
        FEEDBACK_ROW_SCHEMA,
    )


def to_payloads(notifications: DataFrame) -> DataFrame:
    """Serialize notifications to JSON records, keyed by delivery so that consumers can detect duplicates."""
    return notifications.select(
        F.concat_ws(":", *DELIVERY_KEY).alias("msg_key"),
        F.to_json(F.struct(*NOTIFICATION_SCHEMA.names)).alias("msg_value"),
    )


def from_payloads(records: DataFrame) -> DataFrame:
    """Deserialize published records into notifications, keeping the raw `payload` text."""
    return decode_json(
        records, NOTIFICATION_SCHEMA, keep=[decode_utf8("msg_value").alias("payload")]
    ).drop(DECODE_ERROR)


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Drop retries and revisions before they fan out in the subscriber join."""
    return first_per_key(offers, _OFFER_KEY, ARRIVAL_ORDER)


def filter_by_campaigns(
    sent: DataFrame, offers: DataFrame, max_pushdown_ids: int = 1000
) -> DataFrame:
    """Filter `sent` to the campaigns in `offers` using predicate pushdown, or return it unfiltered if there are too many."""
    campaign_ids = (
        offers.select("adv_campaign_id")
        .distinct()
        .limit(max_pushdown_ids + 1)
        .toArrow()[0]
        .to_pylist()
    )
    return (
        sent.where(F.col("adv_campaign_id").isin(campaign_ids))
        if len(campaign_ids) <= max_pushdown_ids
        else sent
    )


def build_first_notifications(
    offers: DataFrame, subscribers: DataFrame, sent: DataFrame | None
) -> DataFrame:
    """Build one notification per campaign and client not in `sent`, using the earliest offer from `deduplicate_offers`."""
    return _find_unsent_deliveries(
        offers,
        subscribers,
        sent,
        lambda df: first_per_key(df, DELIVERY_KEY, ARRIVAL_ORDER),
    )


def build_pending_notifications(
    messages: DataFrame, subscribers: DataFrame, sent: DataFrame, now: int
) -> DataFrame:
    """Build one notification per active campaign and subscriber not in `sent`, using the latest active version."""
    offers = materialize(
        last_per_key(select_sendable_offers(messages, now), _OFFER_KEY, VERSION_ORDER)
    )
    return _find_unsent_deliveries(
        offers,
        subscribers,
        sent,
        lambda df: last_per_key(df, DELIVERY_KEY, VERSION_ORDER),
    )


def _find_unsent_deliveries(
    offers: DataFrame,
    subscribers: DataFrame,
    sent: DataFrame | None,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the deliveries not in `sent`, given one offer per campaign and restaurant.

    Only campaigns shared by several restaurants can produce duplicate deliveries, so only their
    notifications are passed to `deduplicate`. All others skip that shuffle.
    """
    shared_flags = offers.groupBy("adv_campaign_id").agg(
        (F.count("*") > 1).alias("shared")
    )
    deliveries = tiled_join(
        offers.join(shared_flags, "adv_campaign_id"),
        deduplicate_subscribers(subscribers),
        "restaurant_id",
    )
    if sent is not None:
        # Filter the history to the current campaigns before the shuffle. Force a sort-merge join: millions
        # of deliveries for a restaurant chain can compress into a file that looks small enough to broadcast.
        sent_keys = (
            sent.select(*DELIVERY_KEY)
            .join(offers, "adv_campaign_id", "left_semi")
            .distinct()
        )
        deliveries = deliveries.join(sent_keys.hint("merge"), DELIVERY_KEY, "left_anti")
    return (
        deliveries.where(~F.col("shared"))
        .unionByName(deduplicate(deliveries.where("shared")))
        .select(*NOTIFICATION_SCHEMA.names)
    )


def select_most_urgent(
    messages: DataFrame, subscribers: DataFrame, now: int, max_per_client: int = 3
) -> DataFrame:
    """Return each client's `max_per_client` active campaigns that end soonest, counting the rest as `held_back`.

    A client's top N campaigns are always among the top N of their restaurants. Joining only those to the
    subscribers avoids a row explosion for restaurant chains with many campaigns and subscribers.
    """
    urgency_order = [END, "adv_campaign_id"]
    active_campaigns = filter_active(get_latest_periods(messages), now).select(
        "restaurant_id", *urgency_order
    )
    subscriptions = deduplicate_subscribers(subscribers)
    candidates = top_n_per_key(
        active_campaigns, ["restaurant_id"], urgency_order, max_per_client, "priority"
    )
    held_back_counts = (
        active_campaigns.groupBy("restaurant_id")
        .count()
        .join(subscriptions, "restaurant_id")
        .groupBy("client_id")
        .agg(F.greatest(F.sum("count") - max_per_client, F.lit(0)).alias("held_back"))
    )
    return (
        top_n_per_key(
            candidates.join(subscriptions, "restaurant_id"),
            ["client_id"],
            urgency_order,
            max_per_client,
            "priority",
        )
        .join(held_back_counts, "client_id")
        .select(
            "client_id",
            "priority",
            "adv_campaign_id",
            "restaurant_id",
            END,
            "held_back",
        )
    )


def schedule_on_first_ping(
    messages: DataFrame, subscribers: DataFrame, pings: DataFrame
) -> DataFrame:
    """Set `deliver_at` to each subscriber's first ping once a campaign has arrived and while it is active, or null if none."""
    eligible_from = F.greatest(
        F.least(START_COLUMN, F.lit(MAX_EPOCH_SECONDS)) + 1,
        ceil_epoch_second("msg_timestamp"),
    )
    campaigns = get_initial_periods(messages).select(
        "adv_campaign_id",
        "restaurant_id",
        END,
        F.timestamp_seconds(eligible_from).alias("ping_time"),
    )
    deliveries = tiled_join(
        materialize(campaigns), deduplicate_subscribers(subscribers), "restaurant_id"
    )
    return with_next_event(
        deliveries, pings, "client_id", "ping_time", "online_at"
    ).select(
        *DELIVERY_KEY,
        "restaurant_id",
        F.when(F.unix_seconds("online_at") < F.col(END), F.col("online_at")).alias(
            "deliver_at"
        ),
    )


def reconcile_deliveries(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Count the feedback table rows and result topic messages per campaign and client."""
    combined = stored.select(*DELIVERY_KEY, F.lit(True).alias("is_stored")).union(
        published.select(*DELIVERY_KEY, F.lit(False))
    )
    return combined.groupBy(*DELIVERY_KEY).agg(
        F.count_if("is_stored").alias("stored"),
        F.count_if(~F.col("is_stored")).alias("published"),
    )
