"""Queries that update, deduplicate and report on the feedback table."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.plans import feedback
from nearcast.plans.notifications import DELIVERY_KEY, SENT_AT
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs, run_replay
from nearcast.sources.replay import ReplaySource
from nearcast.streaming.replies import match_replies


def feedback_reply_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the clients' latest replies into the feedback column, and return the resulting rows."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "merged-feedback")
    merged = outputs.versioned_table("feedback")
    batch.merge_replies(
        spark,
        dataset.feedback_table,
        dataset.reply_table,
        merged,
        outputs.table("stray_replies"),
    )
    return merged.read(spark).select(
        "id", "client_id", "adv_campaign_id", "feedback", "reply_id"
    )


FEEDBACK_REPLY_MERGE_SQL = """
WITH winners AS (
    SELECT * FROM feedback_replies WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, adv_campaign_id ORDER BY replied_at DESC, reply_id DESC) = 1)
SELECT id, client_id, adv_campaign_id, coalesce(winners.feedback, sent.feedback) AS feedback, reply_id
FROM subscribers_feedback sent LEFT JOIN winners USING (client_id, adv_campaign_id)
"""


def feedback_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feedback table by campaign and client after replays, preserving the client's response."""
    output_table = RunOutputs(spark, "repaired-feedback").versioned_table("feedback")
    deduplicated = batch.repair_feedback(
        spark, ExportDataset(spark, data_dir).feedback_table, output_table
    )
    return deduplicated.select(
        *DELIVERY_KEY, "id", "restaurant_id", SENT_AT, "feedback", "copies"
    )


FEEDBACK_TABLE_DEDUP_SQL = """
SELECT adv_campaign_id, client_id, id, restaurant_id, trigger_datetime_created,
       arg_max(feedback, id) FILTER (feedback IS NOT NULL) OVER w AS feedback, count(*) OVER w AS copies
FROM subscribers_feedback WINDOW w AS (PARTITION BY adv_campaign_id, client_id)
QUALIFY row_number() OVER (w ORDER BY trigger_datetime_created, id) = 1
"""


def campaign_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notification response rates per campaign, per restaurant and overall."""
    return feedback.compute_response_rates(ExportDataset(spark, data_dir).feedback())


CAMPAIGN_RESPONSE_RATES_SQL = """
SELECT ['campaign', 'restaurant', 'total'][1 + grouping(restaurant_id) + grouping(adv_campaign_id)] AS scope,
       restaurant_id, adv_campaign_id, count(*) AS deliveries, count(*) FILTER (answers > 0) AS answered,
       count(DISTINCT client_id) AS clients, answered / nullif(deliveries, 0) AS response_rate
FROM (SELECT restaurant_id, adv_campaign_id, client_id, count(feedback) AS answers
      FROM subscribers_feedback GROUP BY ALL)
GROUP BY ROLLUP (restaurant_id, adv_campaign_id)
"""


def notification_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rates by a client's notification count in the prior week, to help choose a frequency cap."""
    return feedback.compute_fatigue(ExportDataset(spark, data_dir).feedback())


NOTIFICATION_FATIGUE_SQL = """
WITH sent AS (
    SELECT client_id, min(trigger_datetime_created)::BIGINT AS at_second, count(feedback) AS answers
    FROM subscribers_feedback GROUP BY client_id, adv_campaign_id),
pressed AS (
    SELECT answers, (SELECT count(*) FROM sent other
                     WHERE other.client_id = sent.client_id
                       AND sent.at_second - other.at_second BETWEEN 1 AND 604800) AS earlier
    FROM sent)
SELECT earlier AS earlier_deliveries, count(*) AS deliveries, count(*) FILTER (answers > 0) AS answered,
       answered / deliveries AS response_rate
FROM pressed GROUP BY 1
"""


def feedback_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored notifications sent outside the campaign period, to non-subscribers or for unknown campaigns."""
    dataset = ExportDataset(spark, data_dir)
    return feedback.find_invalid_deliveries(
        dataset.feedback(), dataset.messages(), dataset.subscribers()
    )


FEEDBACK_DELIVERY_AUDIT_SQL = f"""
WITH {sql.messages()},
flagged AS (
    SELECT id, adv_campaign_id, client_id, NOT ({sql.active("trigger_datetime_created")}) AS outside_period,
           NOT EXISTS (FROM audience a WHERE a.client_id = f.client_id AND a.restaurant_id = f.restaurant_id)
               AS not_subscribed,
           NOT EXISTS (FROM messages m WHERE m.adv_campaign_id = f.adv_campaign_id) AS unknown_campaign
    FROM subscribers_feedback f)
SELECT * FROM flagged WHERE outside_period OR not_subscribed OR unknown_campaign
"""


def notification_reply_join_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Match sent notifications to replies that follow within one day, using a stream-stream join."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "answered")
    notifications = ReplaySource(dataset.feedback(), num_batches, "id")
    replies = ReplaySource(dataset.replies(), num_batches, "reply_id")
    matches = outputs.table("matches")
    run_replay(
        match_replies(spark, notifications, replies, matches, outputs.checkpoint),
        notifications,
        replies,
    )
    return matches.read(spark)


NOTIFICATION_REPLY_JOIN_STREAM_SQL = f"""
SELECT id, reply_id, client_id, adv_campaign_id,
       {sql.seconds("replied_at")} - trigger_datetime_created AS delay_seconds, replies.feedback
FROM subscribers_feedback JOIN (SELECT DISTINCT * FROM feedback_replies) replies USING (client_id, adv_campaign_id)
WHERE delay_seconds BETWEEN 0 AND 86400
"""
