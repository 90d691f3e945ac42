"""DuckDB expressions and common table expressions (CTEs) shared by the queries' SQL definitions."""

from pyspark.sql.types import StructType

from nearcast.queries.export import EXPORTED_AT
from nearcast.schemas import (
    ANONYMOUS_CLIENT_ID,
    CAMPAIGN_MESSAGE_SCHEMA,
    CLIENT_PING_SCHEMA,
    SUBSCRIPTION_EVENT_SCHEMA,
)

ARRIVAL_ORDER_ASC = "msg_timestamp, msg_partition, msg_offset"
ARRIVAL_ORDER_DESC = "msg_timestamp DESC, msg_partition DESC, msg_offset DESC"
MESSAGE_FIELDS = ", ".join(CAMPAIGN_MESSAGE_SCHEMA.names)


def parse_json_objects(topic: str) -> str:
    """Build a subquery of the topic's records, adding top-level `field_names` and `field_values` for JSON objects."""
    return f"""(
        SELECT *, json_keys(doc) AS field_names, json_extract(doc, '$.*') AS field_values
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
            FROM (SELECT *, try(decode(msg_value)) AS body FROM {topic})))"""


def last_field_value(name: str) -> str:
    return f"list_reverse(field_values)[list_position(list_reverse(field_names), '{name}')]"


def select_decoded(topic: str, schema: StructType) -> str:
    def build_column_expr(name: str, data_type: str) -> str:
        value = last_field_value(name)
        if data_type == "string":
            return f"{value} ->> '$'"
        json_types = "'BIGINT', 'UBIGINT'" + (
            ", 'DOUBLE'" if data_type == "double" else ""
        )
        return f"CASE WHEN json_type({value}) IN ({json_types}) THEN try_cast({value}::TEXT AS {data_type}) END"

    columns = ", ".join(
        f'{build_column_expr(field.name, field.dataType.simpleString())} AS "{field.name}"'
        for field in schema
    )
    return f"SELECT *, {columns} FROM {parse_json_objects(topic)}"


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = (
        f"least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"
    )
    return (
        f"trunc(2 * 6371000 * atan2(sqrt({haversine}), sqrt(1 - {haversine})))::INTEGER"
    )


def near(positions: str, radius_m: int = 1000) -> str:
    """Build the `near` CTE, joining `positions` to campaigns within the radius. Requires `PLACED_CAMPAIGNS_CTE`."""
    return f"""
near AS MATERIALIZED (
    WITH located AS MATERIALIZED (SELECT * FROM {positions} WHERE {VALID_POSITION})
    SELECT *, {distance("lat", "lon", "point_lat", "point_lon")} AS distance
    FROM located JOIN placed ON lat BETWEEN point_lat - {radius_m / 100_000} AND point_lat + {radius_m / 100_000}
    WHERE distance <= {radius_m})"""


def fixes(predicate: str = "true") -> str:
    """Build the `pings` and `fixes` CTEs. Fixes are the valid pings matching `predicate`, deduplicated."""
    return f"""{PINGS_CTE},
fixes AS MATERIALIZED (
    SELECT client_id, ping_time, lat, lon, {ARRIVAL_ORDER_ASC} FROM pings WHERE {IS_VALID_PING} AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY client_id, ping_time ORDER BY {ARRIVAL_ORDER_ASC}) = 1)"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def seconds(timestamp: str) -> str:
    return f"floor(epoch({timestamp}))::BIGINT"


def active(now: int | str = EXPORTED_AT) -> str:
    return f"adv_campaign_datetime_start < {now} AND {now} < adv_campaign_datetime_end"


VALID_POSITION = "abs(lat) <= 90 AND abs(lon) <= 180"
IS_VALID_PING = f"client_id IS NOT NULL AND ping_time IS NOT NULL AND {VALID_POSITION}"
IS_IDENTIFIED_CLIENT = f"client_id <> '{ANONYMOUS_CLIENT_ID}'"
IS_TIMELY = "abs(epoch_us(msg_timestamp) - epoch_us(ping_time)) <= 600000000"

PINGS_CTE = f"""
pings AS MATERIALIZED (
    SELECT *, CASE WHEN trunc("timestamp") BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamptz(trunc("timestamp")::BIGINT * 1000000) END AS ping_time
    FROM ({select_decoded("ping_topic", CLIENT_PING_SCHEMA)}))"""

PLACED_CAMPAIGNS_CTE = """
placed AS MATERIALIZED (
    SELECT id AS adv_campaign_id, * FROM marketing_companies WHERE abs(point_lat) <= 90 AND abs(point_lon) <= 180)"""

SUBSCRIPTIONS_CTE = f"""
subscriptions AS MATERIALIZED ({select_decoded("subscription_topic", SUBSCRIPTION_EVENT_SCHEMA)})"""


def messages(topic: str = "campaign_topic") -> str:
    """Build the `messages`, `complete`, `newest` (per campaign), `audience` and `notifications` (to send) CTEs."""
    return f"""
messages AS MATERIALIZED ({select_decoded(topic, CAMPAIGN_MESSAGE_SCHEMA)}),
complete AS (SELECT * FROM messages WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CAMPAIGN_MESSAGE_SCHEMA.names)}),
newest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY adv_campaign_id ORDER BY datetime_created DESC, {ARRIVAL_ORDER_DESC}) = 1),
audience AS (SELECT DISTINCT * FROM subscribers_restaurants WHERE client_id IS NOT NULL AND restaurant_id IS NOT NULL),
notifications AS (
    SELECT {MESSAGE_FIELDS}, client_id, {EXPORTED_AT} AS trigger_datetime_created
    FROM complete JOIN subscribers_restaurants USING (restaurant_id)
    WHERE {active()} AND client_id IS NOT NULL)"""
