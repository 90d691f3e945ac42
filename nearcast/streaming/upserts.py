"""Jobs that upsert the latest row per key into a table at `path`, and readers for those tables.

Rows are stored with their arrival-order columns, so results are independent of batch boundaries
and of the order in which partitions are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.plans.campaigns import to_catalog_entries, decode_messages, merge_catalog
from nearcast.plans.pings import (
    FIX_COLUMNS,
    LATENESS_SECONDS,
    decode_pings,
    delay_seconds,
    latest_positions,
)
from nearcast.plans.subscriptions import (
    latest_changes,
    get_active_subscriptions,
    decode_subscription_changes,
)
from nearcast.schemas import ARRIVAL_ORDER
from nearcast.sources.base import StreamSource
from nearcast.sources.tables import UpsertTable
from nearcast.streaming.job import Stage, StreamJob


def track_subscriptions(
    spark: SparkSession, events: StreamSource, path: str, checkpoint: str
) -> StreamJob:
    """Apply the subscription topic's inserts, updates and deletes."""
    changes = decode_subscription_changes(events.stream(spark))
    return StreamJob(
        checkpoint, Stage("merge", changes, UpsertTable(path, latest_changes).write)
    )


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return get_active_subscriptions(UpsertTable(path, latest_changes).read(spark))


def track_catalog(
    spark: SparkSession, messages: StreamSource, path: str, checkpoint: str
) -> StreamJob:
    """Upsert each campaign's latest complete message. Late-arriving older versions never overwrite it."""
    entries = to_catalog_entries(decode_messages(messages.stream(spark)))
    return StreamJob(
        checkpoint, Stage("merge", entries, UpsertTable(path, merge_catalog).write)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return UpsertTable(path, merge_catalog).read(spark).drop(*ARRIVAL_ORDER)


def track_positions(
    spark: SparkSession,
    pings: StreamSource,
    path: str,
    checkpoint: str,
    max_ahead: int = LATENESS_SECONDS,
) -> StreamJob:
    """Upsert each client's latest position.

    Pings timestamped more than `max_ahead` seconds after their arrival are ignored. Otherwise, one
    future timestamp from a faulty clock would block all further updates for that client.
    """
    valid_pings = decode_pings(pings.stream(spark)).where(delay_seconds() >= -max_ahead)
    return StreamJob(
        checkpoint,
        Stage("merge", valid_pings, UpsertTable(path, latest_positions).write),
    )


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    positions = UpsertTable(path, latest_positions).read(spark)
    return positions.select(*FIX_COLUMNS, F.col("msg_timestamp").alias("received_at"))
