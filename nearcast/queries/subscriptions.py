"""Subscription topic queries: parsed records, current state and price history."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.plans import subscriptions
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs, run_replay
from nearcast.sources.replay import ReplaySource
from nearcast.streaming import upserts

_ACTIVE_SUBSCRIPTIONS_CTE = f"""{sql.SUBSCRIPTIONS_CTE},
live AS (
    SELECT * FROM subscriptions WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR subscription_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1 AND msg_value IS NOT NULL)"""


def subscription_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full subscription topic as a typed table with record metadata, and print ten rows."""
    return batch.preview_subscriptions(
        spark, ExportDataset(spark, data_dir).subscription_topic
    )


SUBSCRIPTION_TOPIC_TABLE_SQL = f"""
WITH {sql.SUBSCRIPTIONS_CTE}
SELECT subscription_id, name, description, price, currency, decode(msg_key) AS msg_key, body AS msg_value,
       topic, msg_partition, msg_offset, msg_timestamp, msg_timestamp_type
FROM subscriptions
"""


def subscription_state_upsert(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Stream inserts, updates and deletes into a table of current subscriptions, and return it."""
    topic = ReplaySource(
        ExportDataset(spark, data_dir).subscription_topic.read(spark), instalments
    )
    outputs = RunOutputs(spark, "subscriptions")
    run_replay(
        upserts.track_subscriptions(
            spark, topic, outputs.path("current"), outputs.checkpoint
        ),
        topic,
    )
    return upserts.read_subscriptions(spark, outputs.path("current"))


SUBSCRIPTION_STATE_UPSERT_SQL = f"""
WITH {_ACTIVE_SUBSCRIPTIONS_CTE}
SELECT decode(msg_key) AS msg_key, subscription_id, name, description, price, currency, msg_timestamp AS updated_at
FROM live
"""


def subscription_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's price history with validity intervals (SCD Type 2)."""
    return subscriptions.build_price_history(
        ExportDataset(spark, data_dir).subscription_topic.read(spark)
    )


SUBSCRIPTION_PRICE_HISTORY_SQL = f"""
WITH {sql.SUBSCRIPTIONS_CTE},
flagged AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w AS changed
    FROM subscriptions WHERE subscription_id IS NOT NULL AND price IS NOT NULL
    WINDOW w AS (PARTITION BY subscription_id ORDER BY {sql.ARRIVAL_ORDER_ASC})),
numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY subscription_id ORDER BY {sql.ARRIVAL_ORDER_ASC}))::INTEGER AS version
    FROM flagged)
SELECT subscription_id, version, price, currency, min(msg_timestamp) AS valid_from,
       lead(min(msg_timestamp)) OVER (PARTITION BY subscription_id ORDER BY version) AS valid_to, count(*) AS records
FROM numbered GROUP BY subscription_id, version, price, currency
"""


def subscription_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and price statistics for active subscriptions by currency."""
    changes = subscriptions.decode_subscription_changes(
        ExportDataset(spark, data_dir).subscription_topic.read(spark)
    )
    return subscriptions.summarize_prices(
        subscriptions.get_active_subscriptions(subscriptions.latest_changes(changes))
    )


SUBSCRIPTION_PRICE_SUMMARY_SQL = f"""
WITH {_ACTIVE_SUBSCRIPTIONS_CTE}
SELECT translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
       count(*) AS subscriptions, count(price) AS priced, sum(price) AS total_price,
       min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM live GROUP BY 1
"""
