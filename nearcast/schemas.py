"""Schemas for topic records, their JSON payloads and the database tables."""

from pyspark.sql.types import StructField, StructType


def _schema(*base_schemas: StructType, **columns: str) -> StructType:
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema]
    )
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


def _as_non_nullable(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType, False) for field in schema]
    )


TOPIC_RECORD_SCHEMA = _schema(
    msg_key="binary",
    msg_value="binary",
    topic="string",
    msg_partition="integer",
    msg_offset="long",
    msg_timestamp="timestamp",
    msg_timestamp_type="integer",
)
RECORD_ID_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_timestamp", *RECORD_ID_COLUMNS)

# Optional column that sets the publish order of records with the same key.
SEQUENCE_COLUMN = "sequence"

# Field names and types of the three message formats, as producers send them. Times are epoch seconds.
SUBSCRIPTION_EVENT_SCHEMA = _schema(
    subscription_id="integer",
    name="string",
    description="string",
    price="double",
    currency="string",
)
CLIENT_PING_SCHEMA = _schema(
    client_id="string", timestamp="double", lat="double", lon="double"
)
CAMPAIGN_MESSAGE_SCHEMA = _schema(
    restaurant_id="string",
    adv_campaign_id="string",
    adv_campaign_content="string",
    adv_campaign_owner="string",
    adv_campaign_owner_contact="string",
    adv_campaign_datetime_start="long",
    adv_campaign_datetime_end="long",
    datetime_created="long",
)

NOTIFICATION_SCHEMA = _schema(
    CAMPAIGN_MESSAGE_SCHEMA, client_id="string", trigger_datetime_created="integer"
)

# The feedback table's insert schema, and its full schema including the generated key.
FEEDBACK_ROW_SCHEMA = _schema(_as_non_nullable(NOTIFICATION_SCHEMA), feedback="string")
FEEDBACK_TABLE_SCHEMA = _schema(
    _as_non_nullable(_schema(id="long")), FEEDBACK_ROW_SCHEMA
)

FEEDBACK_REPLY_SCHEMA = _schema(
    reply_id="long",
    client_id="string",
    adv_campaign_id="string",
    replied_at="timestamp",
    feedback="string",
)
PLACED_CAMPAIGN_SCHEMA = _schema(
    id="long",
    name="string",
    description="string",
    start_time="timestamp",
    end_time="timestamp",
    point_lat="double",
    point_lon="double",
)
SUBSCRIBER_SCHEMA = _schema(client_id="string", restaurant_id="string")
FEED_LINE_SCHEMA = _schema(line_no="long", line_text="string")

# Sentinel ID shared by all anonymous devices.
ANONYMOUS_CLIENT_ID = "00000000-0000-0000-0000-000000000000"
