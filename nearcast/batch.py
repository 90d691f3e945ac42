"""Batch jobs that read from and write to caller-supplied sources and sinks."""

from pyspark.sql import DataFrame, SparkSession

from nearcast.models.response import ResponseModel
from nearcast.operators.decode import enforce_schema
from nearcast.plans import campaigns as campaign_plans
from nearcast.plans import feedback as feedback_plans
from nearcast.plans import notifications, proximity, reach, topics
from nearcast.plans.pings import (
    accepted,
    decode_pings,
    rejected,
    validate_pings,
    to_fixes,
)
from nearcast.plans.profiles import build_client_profiles
from nearcast.schemas import (
    FEEDBACK_TABLE_SCHEMA,
    RECORD_ID_COLUMNS,
    SUBSCRIPTION_EVENT_SCHEMA,
)
from nearcast.scratch import cached, materialize, materialized
from nearcast.sources.base import Batch, Sink, Source, Table
from nearcast.sources.console import preview
from nearcast.sources.tables import VersionedTable


def snapshot(spark: SparkSession, source: Source, path: str) -> None:
    """Write a Parquet snapshot of a topic or table to the new directory `path`, e.g. for an export."""
    source.read(spark).write.parquet(path)


def preview_subscriptions(
    spark: SparkSession, events: Source, count: int = 10
) -> DataFrame:
    """Print `count` arbitrary rows of the subscription topic and return the full typed DataFrame."""
    events_df = topics.to_typed_table(events.read(spark), SUBSCRIPTION_EVENT_SCHEMA)
    preview(events_df, count)
    return events_df


def publish_lines(spark: SparkSession, lines: Source, topic: Sink) -> None:
    """Publish `key:value` lines to a topic, partitioning by key and preserving per-key order."""
    topic.write(topics.lines_to_records(lines.read(spark)), Batch.fresh())


def export_lines(spark: SparkSession, topic: Source, path: str) -> DataFrame:
    """Write a topic as `key:value` lines to the new directory `path` and return the lines.

    Each topic partition gets a subdirectory whose files, sorted by name, are in offset order.
    Large partitions are written by multiple tasks.
    """
    lines = topics.records_to_lines(topic.read(spark))
    sorted_df = lines.repartitionByRange(*RECORD_ID_COLUMNS).sortWithinPartitions(
        *RECORD_ID_COLUMNS
    )
    sorted_df.select("msg_partition", "line_text").write.partitionBy(
        "msg_partition"
    ).text(path)
    return lines


def screen_ping_topic(
    spark: SparkSession, pings: Source, sink: Sink, quarantine: Sink
) -> None:
    """Write valid pings to `sink` and rejected records, with their reason and raw value, to `quarantine`."""
    with cached(validate_pings(decode_pings(pings.read(spark)))) as validated_df:
        sink.write(accepted(validated_df), Batch.fresh())
        quarantine.write(rejected(validated_df), Batch.fresh())


def screen_campaign_topic(
    spark: SparkSession, messages: Source, quarantine: Sink
) -> None:
    """Write invalid campaign messages to `quarantine` with the rejection reason."""
    quarantine.write(
        campaign_plans.find_invalid_messages(messages.read(spark)), Batch.fresh()
    )


def backfill_matches(
    spark: SparkSession, pings: Source, campaigns: Source, matches: VersionedTable
) -> None:
    """Overwrite `matches` with the first match per client and campaign across the full history."""
    matches.replace(
        proximity.summarize_client_matches(
            to_fixes(decode_pings(pings.read(spark))), campaigns.read(spark)
        )
    )


def sketch_reach(
    spark: SparkSession, pings: Source, campaigns: Source, sketches: Sink
) -> None:
    """Append daily reach sketches for the pings. Overlapping runs do not double-count clients."""
    sketches.write(
        reach.build_daily_reach_sketches(
            decode_pings(pings.read(spark)), campaigns.read(spark)
        ),
        Batch.fresh(),
    )


def build_profiles(
    spark: SparkSession,
    pings: Source,
    subscribers: Source,
    feedback: Source,
    replies: Source,
    profiles: VersionedTable,
) -> None:
    """Overwrite `profiles` with one row per client, built from positions, subscriptions, notifications and replies."""
    with materialized(to_fixes(decode_pings(pings.read(spark)))) as fixes_df:
        profiles.replace(
            build_client_profiles(
                fixes_df,
                subscribers.read(spark),
                feedback.read(spark),
                replies.read(spark),
            )
        )


def append_notifications(
    spark: SparkSession, messages: Source, subscribers: Source, feedback: Sink, now: int
) -> None:
    """Append a notification per message active at `now` and matching subscriber row, even if already sent."""
    with cached(
        notifications.select_sendable_offers(
            campaign_plans.decode_messages(messages.read(spark)), now
        )
    ) as offers_df:
        matched_df = notifications.match_subscribers(offers_df, subscribers.read(spark))
        feedback.write(notifications.to_feedback_rows(matched_df), Batch.fresh())


def catch_up(
    spark: SparkSession,
    messages: Source,
    subscribers: Source,
    feedback: Table,
    now: int,
) -> DataFrame:
    """Append and return the notifications missing from the feedback table for campaigns active at `now`."""
    decoded_df = campaign_plans.decode_messages(messages.read(spark))
    pending_df = notifications.build_pending_notifications(
        decoded_df, subscribers.read(spark), feedback.read(spark), now
    )
    # Materialize first, because the append modifies the table this DataFrame is computed from.
    pending_df = materialize(pending_df)
    feedback.write(notifications.to_feedback_rows(pending_df), Batch.fresh())
    return pending_df


def merge_replies(
    spark: SparkSession,
    feedback: Source,
    replies: Source,
    merged: VersionedTable,
    strays: Sink,
) -> None:
    """Overwrite `merged` with the feedback table plus the latest replies; write unusable replies to `strays`."""
    feedback_df = feedback.read(spark)
    replies_df = replies.read(spark)
    merged.replace(feedback_plans.merge_replies(feedback_df, replies_df))
    strays.write(feedback_plans.stray_replies(feedback_df, replies_df), Batch.fresh())


def repair_feedback(
    spark: SparkSession, feedback: Source, repaired: VersionedTable
) -> DataFrame:
    """Overwrite `repaired` with the deduplicated feedback rows and return them with their `copies` count."""
    deduplicated_df = materialize(
        feedback_plans.deduplicate_deliveries(feedback.read(spark))
    )
    repaired.replace(enforce_schema(deduplicated_df, FEEDBACK_TABLE_SCHEMA))
    return deduplicated_df


def train_response_model(spark: SparkSession, feedback: Source, path: str) -> None:
    """Train a notification response model on the feedback table and save it to the new directory `path`."""
    ResponseModel.train(feedback.read(spark)).save(path)


def score_notifications(
    spark: SparkSession, candidates: Source, model_path: str, sink: Sink
) -> None:
    """Score each notification with a saved model and write it with its response `probability`."""
    sink.write(
        ResponseModel.load(spark, model_path).score(candidates.read(spark)),
        Batch.fresh(),
    )
