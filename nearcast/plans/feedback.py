"""Transformations for the feedback table, which stores sent notifications and client replies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.times import DAY, epoch_day, seconds_between, strictly_between
from nearcast.operators.dedup import first_per_key, last_per_key
from nearcast.operators.tiled_join import tiled_join
from nearcast.plans.campaigns import END, START_COLUMN, deduplicate_subscribers
from nearcast.plans.notifications import DELIVERY_KEY, SENT_AT


def merge_replies(feedback: DataFrame, replies: DataFrame) -> DataFrame:
    """Update each delivery's `feedback` and `reply_id` from its latest complete reply."""
    latest_replies = last_per_key(
        replies.dropna(), DELIVERY_KEY, ["replied_at", "reply_id"]
    ).select(
        *DELIVERY_KEY,
        F.col("feedback").alias("reply"),
        F.col("reply_id").alias("winner"),
    )
    return (
        feedback.join(latest_replies, DELIVERY_KEY, "left")
        .withColumns(
            {"feedback": F.coalesce("reply", "feedback"), "reply_id": F.col("winner")}
        )
        .select(*dict.fromkeys([*feedback.columns, "reply_id"]))
    )


def stray_replies(feedback: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the distinct replies that cannot be merged, with a `reason` of 'incomplete' or 'unmatched'."""
    replies = replies.distinct()
    is_complete = F.array_min(
        F.array(*[F.col(name).isNotNull() for name in replies.columns])
    )
    unmatched = replies.where(is_complete).join(
        feedback.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti"
    )
    incomplete = replies.where(~is_complete).withColumn("reason", F.lit("incomplete"))
    return incomplete.unionByName(unmatched.withColumn("reason", F.lit("unmatched")))


def deduplicate_deliveries(feedback: DataFrame) -> DataFrame:
    """Keep the first delivery per campaign and client, with the last stored feedback and the row count as `copies`."""
    latest_feedback = F.max_by(
        "feedback", F.when(F.col("feedback").isNotNull(), F.col("id"))
    ).alias("feedback")
    return first_per_key(
        feedback,
        DELIVERY_KEY,
        [SENT_AT, "id"],
        latest_feedback,
        F.count("*").alias("copies"),
    )


def compute_response_rates(feedback: DataFrame) -> DataFrame:
    """Compute deliveries, responses, clients and response rate by campaign, restaurant and overall. Replays count once."""
    id_cols = ["restaurant_id", "adv_campaign_id"]
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("deliveries", "answered")
    ]
    per_client = feedback.groupBy(*id_cols, "client_id").agg(
        F.lit(1).alias("deliveries"),
        F.max(F.col("feedback").isNotNull().cast("int")).alias("answered"),
    )
    report = None
    # Roll up each scope from the previous one. Grouping by client lets a plain count replace a distinct count.
    for scope, keys in [
        ("campaign", id_cols),
        ("restaurant", id_cols[:1]),
        ("total", []),
    ]:
        per_client = per_client.groupBy(*keys, "client_id").agg(*sums)
        scope_totals = per_client.groupBy(*keys).agg(
            *sums, F.count("*").alias("clients")
        )
        scope_totals = scope_totals.select(F.lit(scope).alias("scope"), "*")
        report = (
            scope_totals
            if report is None
            else report.unionByName(scope_totals, allowMissingColumns=True)
        )
    return report.withColumn("response_rate", F.try_divide("answered", "deliveries"))


def compute_fatigue(feedback: DataFrame, lookback_seconds: int = 7 * DAY) -> DataFrame:
    """Compute the response rate by `earlier_deliveries`, the client's deliveries 1 to `lookback_seconds` seconds earlier.

    A delivery is the first send of a campaign to a client, and is answered if any of its duplicates is.
    Time is bucketed into periods of `lookback_seconds`: a delivery starts counting in its own period and
    expires at the same offset in the next. Each window partition therefore covers one client and period,
    has at most one row per second, and needs only running sums.
    """
    per_second = (
        feedback.groupBy(*DELIVERY_KEY)
        .agg(
            F.min(SENT_AT).alias("second"),
            (F.count("feedback") > 0).cast("int").alias("has_answer"),
        )
        .selectExpr(
            "client_id",
            "second",
            "stack(2, 0, 1, has_answer, 1, 0, 0) AS (ceased, deliveries, answered)",
        )
        .groupBy(
            "client_id",
            F.expr(f"floor(second / {lookback_seconds}) + ceased AS period"),
            F.expr(f"pmod(second, {lookback_seconds}) AS point"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("deliveries", "answered", "ceased")]
        )
    )
    window = Window.partitionBy("client_id", "period").orderBy("point")
    initial_count = F.sum("ceased").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    net_change = F.sum(F.expr("deliveries - ceased")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_second.withColumn(
            "earlier_deliveries", initial_count + F.zeroifnull(net_change)
        )
        .where("deliveries > 0")
        .groupBy("earlier_deliveries")
        .agg(
            F.sum("deliveries").alias("deliveries"), F.sum("answered").alias("answered")
        )
        .withColumn("response_rate", F.col("answered") / F.col("deliveries"))
    )


def find_invalid_deliveries(
    feedback: DataFrame, messages: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return deliveries sent outside their period, to a non-subscriber, or for a campaign missing from the topic."""
    subscriptions = deduplicate_subscribers(subscribers).withColumn(
        "subscribed", F.lit(True)
    )
    known_campaigns = (
        messages.select("adv_campaign_id")
        .distinct()
        .withColumn("announced", F.lit(True))
    )
    return (
        feedback.join(known_campaigns, "adv_campaign_id", "left")
        .join(subscriptions, ["client_id", "restaurant_id"], "left")
        .select(
            "id",
            *DELIVERY_KEY,
            (~strictly_between(F.col(SENT_AT), F.col(START_COLUMN), F.col(END))).alias(
                "outside_period"
            ),
            F.col("subscribed").isNull().alias("not_subscribed"),
            F.col("announced").isNull().alias("unknown_campaign"),
        )
        .where(
            F.col("outside_period")
            | F.col("not_subscribed")
            | F.col("unknown_campaign")
        )
    )


def join_replies_within_day(events: DataFrame) -> DataFrame:
    """Join each notification to the replies that follow within a day, where at least one side `is_new`.

    `events` holds both types, distinguished by `is_reply`, each with an `id` and `time`. The join key
    includes the send day and whether the notification is new, so old rows are never rejoined to each other.
    """
    join_key = F.struct(*DELIVERY_KEY, "sent_day", "sent_is_new").alias("key")
    day, is_new = epoch_day("time"), F.col("is_new")
    sent = events.where("NOT is_reply").withColumns(
        {"sent_day": day, "sent_is_new": is_new}
    )
    replies = (
        events.where("is_reply")
        .withColumn("sent_day", F.explode(F.array(day - 1, day)))
        .withColumn(
            "sent_is_new",
            F.explode(F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))),
        )
        .select(
            join_key,
            F.col("id").alias("reply_id"),
            F.col("time").alias("replied_at"),
            "feedback",
        )
    )
    return (
        tiled_join(sent.select(join_key, "id", "time"), replies, "key")
        .withColumn("delay_seconds", seconds_between("time", "replied_at"))
        .where(F.col("delay_seconds").between(0, DAY))
        .select(
            "id",
            "reply_id",
            "key.client_id",
            "key.adv_campaign_id",
            "delay_seconds",
            "feedback",
        )
    )
