"""Campaign messages: the announcements, retries and revisions that restaurants publish."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.messages import DECODE_ERROR, decode_utf8
from nearcast.functions.times import HOUR, strictly_between
from nearcast.operators.decode import decode_json
from nearcast.operators.dedup import first_per_key, last_per_key
from nearcast.schemas import ARRIVAL_ORDER, CAMPAIGN_MESSAGE_SCHEMA, RECORD_ID_COLUMNS

START_COLUMN = "adv_campaign_datetime_start"
END = "adv_campaign_datetime_end"

# Campaign versions are ordered by creation time, with arrival order as the tiebreaker.
VERSION_ORDER = ("datetime_created", *ARRIVAL_ORDER)


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each record into a message, keeping malformed records and the arrival order columns."""
    return decode_json(records, CAMPAIGN_MESSAGE_SCHEMA, keep=ARRIVAL_ORDER).drop(
        DECODE_ERROR
    )


def filter_complete(messages: DataFrame) -> DataFrame:
    """Keep messages with all eight fields non-null, as the feedback table requires."""
    return messages.dropna(subset=CAMPAIGN_MESSAGE_SCHEMA.names)


def filter_active(messages: DataFrame, now: int | Column) -> DataFrame:
    """Keep messages whose period contains `now` (epoch seconds), excluding both bounds."""
    return messages.where(strictly_between(F.lit(now), F.col(START_COLUMN), F.col(END)))


def get_latest_periods(messages: DataFrame) -> DataFrame:
    """Return each campaign's restaurant and period from its latest complete message."""
    return last_per_key(_select_periods(messages), ["adv_campaign_id"], VERSION_ORDER)


def get_initial_periods(messages: DataFrame) -> DataFrame:
    """Return each campaign's restaurant and period from the first complete message to arrive."""
    return first_per_key(_select_periods(messages), ["adv_campaign_id"], ARRIVAL_ORDER)


def _select_periods(messages: DataFrame) -> DataFrame:
    return filter_complete(messages).select(
        "adv_campaign_id", "restaurant_id", START_COLUMN, END, *VERSION_ORDER
    )


def to_catalog_entries(messages: DataFrame) -> DataFrame:
    """Convert each complete message to a catalog row for `merge_catalog`."""
    return filter_complete(messages).withColumns(
        {"messages": F.lit(1).cast("long"), "first_seen": F.col("msg_timestamp")}
    )


def merge_catalog(entries: DataFrame) -> DataFrame:
    """Return each campaign's latest version with its message count and first-seen timestamp."""
    aggregations = [
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
    ]
    return last_per_key(entries, ["adv_campaign_id"], VERSION_ORDER, *aggregations)


def find_invalid_messages(records: DataFrame) -> DataFrame:
    """Return records with a null field or an empty period, along with the failed checks and raw value."""
    null_fields = F.concat_ws(
        ",",
        *[
            F.when(F.col(name).isNull(), name)
            for name in sorted(CAMPAIGN_MESSAGE_SCHEMA.names)
        ],
    )
    return (
        decode_json(
            records, CAMPAIGN_MESSAGE_SCHEMA, keep=[*RECORD_ID_COLUMNS, "msg_value"]
        )
        .select(
            *RECORD_ID_COLUMNS,
            "adv_campaign_id",
            null_fields.alias("null_fields"),
            F.coalesce(F.col(END) <= F.col(START_COLUMN), F.lit(False)).alias(
                "empty_period"
            ),
            decode_utf8("msg_value").alias("raw_value"),
        )
        .where((F.col("null_fields") != "") | F.col("empty_period"))
    )


def schedule_messages(messages: DataFrame) -> DataFrame:
    """Add the `due` time (epoch seconds) and the `status` on arrival to each complete message.

    A message is due on arrival or one second into its period, whichever is later. The status is 'expired'
    if the period has ended by then, 'immediate' if it is due on arrival, and 'waiting' otherwise.
    """
    arrival = F.unix_seconds("msg_timestamp")
    due = F.when(
        F.col(START_COLUMN) < F.col(END),
        F.greatest(arrival, F.try_add(F.col(START_COLUMN), F.lit(1))),
    )
    status = F.when(
        due < F.col(END), F.when(due == arrival, "immediate").otherwise("waiting")
    ).otherwise("expired")
    return filter_complete(messages).withColumns({"due": due, "status": status})


def deduplicate_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the distinct, non-null (client, restaurant) subscription pairs."""
    return subscribers.select("client_id", "restaurant_id").dropna().distinct()


def with_audience_size(df: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add `subscribers`, the distinct subscriber count of each row's restaurant (0 if it has none)."""
    audience_sizes = (
        deduplicate_subscribers(subscribers)
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("subscribers"))
    )
    return df.join(audience_sizes, "restaurant_id", "left").withColumn(
        "subscribers", F.zeroifnull("subscribers")
    )


def compute_active_audiences(
    messages: DataFrame, subscribers: DataFrame, now: int
) -> DataFrame:
    """Return the remaining time and audience size of each active message, including incomplete ones."""
    return with_audience_size(filter_active(messages, now), subscribers).select(
        *RECORD_ID_COLUMNS,
        "restaurant_id",
        "adv_campaign_id",
        (F.col(END) - now).alias("seconds_left"),
        "subscribers",
    )


def compute_hourly_load(
    messages: DataFrame, subscribers: DataFrame, first_hour: int, hours: int
) -> DataFrame:
    """Count active campaigns, restaurants and audience hourly for `hours` hours from `first_hour` (epoch seconds).

    To avoid exploding a campaign into one row per hour, emit +1 at its start and -1 at its end, then
    take running sums. Window partition sizes are bounded by the number of rows in the calendar.
    """

    def to_hour_offset(bound_col: str) -> Column:
        clipped = F.least(
            F.greatest(bound_col, F.lit(first_hour - 1)),
            F.lit(first_hour + hours * HOUR),
        )
        return (clipped - first_hour) / HOUR

    start_hour = F.floor(to_hour_offset(START_COLUMN)) + 1
    end_hour = F.ceil(to_hour_offset(END))
    delta = F.col("step")
    active_count = F.col("level")
    per_restaurant = (
        get_latest_periods(messages)
        .where(start_hour < end_hour)
        .select(
            "restaurant_id",
            F.stack(F.lit(2), start_hour, F.lit(1), end_hour, F.lit(-1)).alias(
                "hour", "step"
            ),
        )
        .groupBy("restaurant_id", "hour")
        .agg(F.sum(delta).alias("step"))
        .withColumn(
            "level",
            F.sum(delta).over(Window.partitionBy("restaurant_id").orderBy("hour")),
        )
    )
    metric_deltas = {
        "campaigns": delta,
        "restaurants": (active_count > 0).cast("int")
        - (active_count - delta > 0).cast("int"),
        "audience": delta * F.col("subscribers"),
    }
    hourly_deltas = (
        with_audience_size(per_restaurant, subscribers)
        .groupBy("hour")
        .agg(*[F.sum(expr).alias(name) for name, expr in metric_deltas.items()])
    )
    calendar = (
        messages.sparkSession.range(hours)
        .toDF("hour")
        .join(hourly_deltas, "hour", "left")
    )
    return calendar.select(
        F.timestamp_seconds(first_hour + F.col("hour") * HOUR).alias("at_hour"),
        *[
            F.sum(F.zeroifnull(name)).over(Window.orderBy("hour")).alias(name)
            for name in metric_deltas
        ],
    )
