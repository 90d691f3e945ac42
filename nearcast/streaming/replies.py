"""Streaming job that joins sent notifications with their replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast import files
from nearcast.functions.times import DAY, utc_date
from nearcast.plans.feedback import join_replies_within_day
from nearcast.plans.notifications import DELIVERY_KEY, SENT_AT
from nearcast.scratch import cached
from nearcast.sources.base import Batch, Sink, StreamSource
from nearcast.sources.tables import DatePartitionedTable
from nearcast.streaming.job import Stage, StreamJob
from nearcast.streaming.memory import StreamClock

_EVENT_SCHEMA = (
    "is_reply boolean, id bigint, adv_campaign_id string, client_id string, time timestamp, feedback string, "
    "batch bigint, day date"
)


def match_replies(
    spark: SparkSession,
    sent: StreamSource,
    replies: StreamSource,
    sink: Sink,
    checkpoint: str,
    lateness: str | None = None,
) -> StreamJob:
    """Append each notification joined with every reply that follows within a day, regardless of arrival order.

    Both streams are deduplicated into a date-partitioned table in the checkpoint directory. Each batch is joined
    with the other stream's adjacent days in tiles, which mitigates skew from a hot client and campaign key.

    By default, history is retained indefinitely and no match is lost. With a `lateness` such as "1 hour",
    rows more than that far behind the latest notification of earlier batches are dropped. Partitions
    that can no longer match are then deleted, but only if this run created them.
    """
    history = get_reply_history_table(checkpoint)
    clock = StreamClock(checkpoint)
    managed_partitions: dict[int, files.ManagedDirectory] = {}

    def apply_watermark(events: DataFrame, batch: Batch) -> DataFrame:
        max_time, _ = clock.advance(events.where("NOT is_reply"), "time", batch)
        watermark = spark.sql(
            f"SELECT unix_seconds(timestamp_seconds({max_time}) - INTERVAL '{lateness}')"
        ).first()[0]
        for day in [day for day in managed_partitions if day < watermark // DAY - 1]:
            managed_partitions.pop(day).remove()
        events = events.where(F.unix_seconds("time") >= watermark)
        for day, date_str in (
            events.select(F.unix_date("day"), F.col("day").cast("string"))
            .distinct()
            .collect()
        ):
            if not files.exists(
                spark, partition_path := f"{history.path}/day={date_str}"
            ):
                managed_partitions[day] = files.ManagedDirectory(
                    spark, history.path, "_day"
                )
                managed_partitions[day].rename(partition_path)
        return events

    def write_matches(batch_df: DataFrame, batch: Batch) -> None:
        metadata_cols = {
            "batch": F.lit(batch.number).cast("long"),
            "day": utc_date("time"),
        }
        with cached(batch_df.distinct().withColumns(metadata_cols)) as events:
            affected_days = history.insert_missing(
                apply_watermark(events, batch) if lateness else events
            )
        days_to_scan = sorted(
            {day + offset for day in affected_days for offset in (-1, 0, 1)}
        )
        candidates = history.read(spark).where(F.unix_date("day").isin(days_to_scan))
        sink.write(
            join_replies_within_day(
                candidates.withColumn("is_new", F.col("batch") == batch.number)
            ),
            batch,
        )

    sent_df = sent.stream(spark).selectExpr(
        "false", "id", *DELIVERY_KEY, f"timestamp_seconds({SENT_AT})", "NULL"
    )
    replies_df = replies.stream(spark).selectExpr(
        "true AS is_reply",
        "bigint(reply_id) AS id",
        *DELIVERY_KEY,
        "replied_at AS time",
        "feedback",
    )
    return StreamJob(
        checkpoint,
        Stage(
            "match",
            replies_df.union(sent_df).dropna(subset=[*DELIVERY_KEY, "time"]),
            write_matches,
        ),
    )


def get_reply_history_table(checkpoint: str) -> DatePartitionedTable:
    """Return the table of notifications and replies stored by `match_replies`, tagged with their ingestion batch."""
    return DatePartitionedTable(
        f"{checkpoint}/history", _EVENT_SCHEMA, "day", ["is_reply", "id"], "time"
    )
