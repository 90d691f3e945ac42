"""Queries on the campaign topic: validation, latest versions, audiences and scheduling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast import batch
from nearcast.functions.times import HOUR
from nearcast.plans import campaigns
from nearcast.queries import definitions as sql
from nearcast.queries.export import EXPORTED_AT, ExportDataset, RunOutputs, run_replay
from nearcast.schemas import CAMPAIGN_MESSAGE_SCHEMA, RECORD_ID_COLUMNS
from nearcast.sources.replay import ReplaySource
from nearcast.streaming import upserts
from nearcast.streaming.notifications import release_when_due, waiting_room

_HOURS_PER_WEEK = 7 * 24


def campaign_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with a null field or an empty campaign period, and return their validation errors."""
    quarantine = RunOutputs(spark, "screened-campaigns").table("quarantine")
    batch.screen_campaign_topic(
        spark, ExportDataset(spark, data_dir).campaign_topic, quarantine
    )
    return quarantine.read(spark).drop("raw_value")


_NULL_FIELD_NAME_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in CAMPAIGN_MESSAGE_SCHEMA.names
)
CAMPAIGN_MESSAGE_VALIDATION_SQL = f"""
WITH {sql.messages()}
SELECT msg_partition, msg_offset, adv_campaign_id,
       coalesce(array_to_string(list_sort([{_NULL_FIELD_NAME_EXPRS}]), ','), '') AS null_fields,
       coalesce(adv_campaign_datetime_end <= adv_campaign_datetime_start, false) AS empty_period
FROM messages WHERE null_fields <> '' OR empty_period
"""


def active_campaign_audiences(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Return the subscriber count for each message active at `now`, including those with no subscribers."""
    dataset = ExportDataset(spark, data_dir)
    return campaigns.compute_active_audiences(
        dataset.messages(), dataset.subscribers(), now
    )


ACTIVE_CAMPAIGN_AUDIENCES_SQL = f"""
WITH {sql.messages()}
SELECT msg_partition, msg_offset, restaurant_id, adv_campaign_id,
       adv_campaign_datetime_end - {EXPORTED_AT} AS seconds_left, count(client_id) AS subscribers
FROM messages LEFT JOIN audience USING (restaurant_id) WHERE {sql.active()} GROUP BY ALL
"""


def campaign_catalog_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert streamed announcements, retries and revisions into a table with the latest row per campaign."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).campaign_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "catalog")
    run_replay(
        upserts.track_catalog(
            spark, source, outputs.path("current"), outputs.checkpoint
        ),
        source,
    )
    return upserts.read_catalog(spark, outputs.path("current"))


CAMPAIGN_CATALOG_UPSERT_SQL = f"""
WITH {sql.messages()},
totals AS (SELECT adv_campaign_id, count(*) AS messages, min(msg_timestamp) AS first_seen FROM complete GROUP BY 1)
SELECT {sql.MESSAGE_FIELDS}, messages, first_seen FROM newest JOIN totals USING (adv_campaign_id)
"""


def campaign_load_calendar(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Return hourly active campaign counts and audience sizes, from four weeks before `now` to one week after."""
    dataset = ExportDataset(spark, data_dir)
    first_hour = (now // HOUR - 4 * _HOURS_PER_WEEK) * HOUR
    return campaigns.compute_hourly_load(
        dataset.messages(), dataset.subscribers(), first_hour, 5 * _HOURS_PER_WEEK
    )


CAMPAIGN_LOAD_CALENDAR_SQL = f"""
WITH {sql.messages()},
sizes AS (SELECT restaurant_id, count(*) AS size FROM audience GROUP BY 1),
hours AS (SELECT {EXPORTED_AT} + 3600 * range AS moment FROM range(-672, 168))
SELECT to_timestamp(moment) AS at_hour, count(adv_campaign_id) AS campaigns,
       count(DISTINCT restaurant_id) AS restaurants, coalesce(sum(size), 0)::BIGINT AS audience
FROM hours LEFT JOIN newest ON {sql.active("moment")} LEFT JOIN sizes USING (restaurant_id) GROUP BY moment
"""


def scheduled_campaign_release_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Buffer early messages until they are active, and return the release status of every complete message."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).campaign_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "releases")
    released = outputs.table("released")
    expired = outputs.table("expired")
    run_replay(
        release_when_due(spark, source, released, expired, outputs.checkpoint), source
    )
    unreleased = expired.read(spark).unionByName(
        waiting_room(outputs.checkpoint).read(spark)
    )
    outcomes = (
        released.read(spark)
        .withColumn("released_at", F.col("due"))
        .unionByName(unreleased, allowMissingColumns=True)
    )
    return outcomes.select(
        *RECORD_ID_COLUMNS, "adv_campaign_id", "status", "released_at"
    )


SCHEDULED_CAMPAIGN_RELEASE_STREAM_SQL = f"""
WITH {sql.messages()},
judged AS (
    SELECT *, {sql.seconds("msg_timestamp")} AS arrival,
           greatest(arrival, adv_campaign_datetime_start + 1::HUGEINT) AS due,
           (SELECT max({sql.seconds("msg_timestamp")}) FROM campaign_topic) AS clock
    FROM complete)
SELECT msg_partition, msg_offset, adv_campaign_id,
       CASE WHEN due >= adv_campaign_datetime_end THEN 'expired' WHEN due = arrival THEN 'immediate'
            WHEN due <= clock THEN 'deferred' ELSE 'waiting' END AS status,
       CASE WHEN status IN ('immediate', 'deferred') THEN due::BIGINT END AS released_at
FROM judged
"""
