"""Queries that load, export and audit topics."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearcast import batch
from nearcast.functions.messages import decode_utf8
from nearcast.plans import topics
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs
from nearcast.schemas import (
    CAMPAIGN_MESSAGE_SCHEMA,
    CLIENT_PING_SCHEMA,
    SUBSCRIPTION_EVENT_SCHEMA,
)

_TOPIC_SCHEMAS = {
    "ping_topic": CLIENT_PING_SCHEMA,
    "campaign_topic": CAMPAIGN_MESSAGE_SCHEMA,
    "subscription_topic": SUBSCRIPTION_EVENT_SCHEMA,
}


def keyed_lines_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text feed as keyed records, and read them back from the topic."""
    topic = RunOutputs(spark, "keyed-lines").topic("campaigns")
    batch.publish_lines(spark, ExportDataset(spark, data_dir).line_feed, topic)
    # The topic starts empty, so each record's offset equals its line number.
    records = topic.read(spark).select(
        "msg_offset", decode_utf8("msg_key"), decode_utf8("msg_value")
    )
    return records.toDF("line_no", "msg_key", "msg_value")


KEYED_LINES_PUBLISH_SQL = """
SELECT line_no,
       CASE WHEN contains(line_text, ':') THEN split_part(line_text, ':', 1) END AS msg_key,
       regexp_replace(line_text, '^[^:]*:', '') AS msg_value
FROM producer_lines WHERE line_text <> ''
"""


def topic_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaign topic to text files of `key:value` lines, and return the lines."""
    return batch.export_lines(
        spark,
        ExportDataset(spark, data_dir).campaign_topic,
        RunOutputs(spark, "dump").path("lines"),
    )


TOPIC_EXPORT_LINES_SQL = """
SELECT msg_partition, msg_offset, concat(decode(msg_key), ':', decode(msg_value)) AS line_text FROM campaign_topic
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate messages, null keys and data volume for each partition of the three topics."""
    return _union_topic_reports(
        spark, data_dir, lambda records, schema: topics.audit_offsets(records)
    )


TOPIC_OFFSET_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS source, msg_partition, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (msg_key IS NULL) AS null_keys, count(*) - count(DISTINCT (msg_key, msg_value)) AS resent,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS skipped
      FROM {topic})
GROUP BY msg_partition
""" for topic in _TOPIC_SCHEMAS)


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: list the observed JSON fields and types to show what the declared schemas drop."""
    return _union_topic_reports(spark, data_dir, topics.field_drift)


TOPIC_FIELD_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS source, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(kind, 'null')) END AS json_type,
       field_name IN {tuple(schema.names)} AS declared,
       count(*) AS records, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM (SELECT field_name, json_type(field_value) AS kind, msg_timestamp
      FROM (SELECT {sql.ARRIVAL_ORDER_ASC}, unnest(field_names) AS field_name, unnest(field_values) AS field_value,
                   generate_subscripts(field_names, 1) AS place
            FROM {sql.parse_json_objects(topic)})
      QUALIFY place = max(place) OVER (PARTITION BY msg_partition, msg_offset, field_name))
GROUP BY ALL
""" for topic, schema in _TOPIC_SCHEMAS.items())


def _union_topic_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, StructType], DataFrame],
) -> DataFrame:
    dataset = ExportDataset(spark, data_dir)
    reports = [
        build_report(getattr(dataset, name).read(spark), schema).select(
            F.lit(name).alias("source"), "*"
        )
        for name, schema in _TOPIC_SCHEMAS.items()
    ]
    return reduce(DataFrame.union, reports)
