"""Client profiles for audience targeting."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs


def client_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one profile per client, built from positions, subscriptions, notifications and replies."""
    dataset = ExportDataset(spark, data_dir)
    profiles = RunOutputs(spark, "profiles").versioned_table("profiles")
    batch.build_profiles(
        spark,
        dataset.ping_topic,
        dataset.subscriber_table,
        dataset.feedback_table,
        dataset.reply_table,
        profiles,
    )
    return profiles.read(spark)


CLIENT_PROFILE_TABLE_SQL = f"""
WITH {sql.fixes()},
clients AS (
    SELECT client_id FROM fixes UNION SELECT client_id FROM subscribers_restaurants
    UNION SELECT client_id FROM subscribers_feedback UNION SELECT client_id FROM feedback_replies),
seen AS (
    SELECT client_id, count(DISTINCT {sql.utc_date("ping_time")}) AS days, max(ping_time) AS last_seen_at
    FROM fixes GROUP BY 1),
usual AS (
    SELECT client_id, floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x FROM fixes
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, cell_y, cell_x) = 1),
subscribed AS (SELECT client_id, count(DISTINCT restaurant_id) AS places FROM subscribers_restaurants GROUP BY 1),
told AS (
    SELECT client_id, count(DISTINCT adv_campaign_id) AS campaigns, max(trigger_datetime_created) AS last_notified,
           count(DISTINCT adv_campaign_id) FILTER (coalesce(sent.feedback, reply.feedback) IS NOT NULL) AS answers
    FROM subscribers_feedback sent LEFT JOIN feedback_replies reply USING (client_id, adv_campaign_id) GROUP BY 1)
SELECT client_id, coalesce(days, 0) AS active_days, last_seen_at, cell_y, cell_x, coalesce(places, 0) AS restaurants,
       coalesce(campaigns, 0) AS notified, coalesce(answers, 0) AS answered, last_notified
FROM clients LEFT JOIN seen USING (client_id) LEFT JOIN usual USING (client_id)
LEFT JOIN subscribed USING (client_id) LEFT JOIN told USING (client_id)
WHERE client_id IS NOT NULL
"""
