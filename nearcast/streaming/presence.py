"""Streaming jobs that need each client's fixes in event-time order, although pings arrive out of order.

They only use *timely* pings, whose event time is within the lateness limit of their arrival time in
either direction. Such a ping lags the latest one by at most twice that limit. Buffering for just over
that long therefore drops none and emits each fix only when no earlier one can arrive. Results are
independent of batch boundaries. `StreamJob.finish` flushes the remaining fixes at the end of the input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.functions.geo import SITE
from nearcast.functions.times import seconds_between
from nearcast.operators.dedup import first_per_key
from nearcast.plans.footfall import aggregate_traffic_by_window
from nearcast.plans.movement import (
    PRESENCE_KEY,
    detect_zone_transitions,
    build_throttled_alerts,
    get_first_fixes,
    net_changes,
    detect_initial_transitions,
)
from nearcast.plans.pings import (
    FIX_COLUMNS,
    PING_KEY,
    TIMELY_SPREAD_SECONDS,
    decode_pings,
    is_timely,
)
from nearcast.plans.proximity import ZONE_RADIUS_M
from nearcast.schemas import ARRIVAL_ORDER
from nearcast.scratch import cached, materialized
from nearcast.sources.base import Batch, Sink, Source, StreamSource
from nearcast.sources.tables import UpsertTable, VersionedTable, create_empty_df
from nearcast.streaming.job import Stage, StreamJob
from nearcast.streaming.memory import StreamClock
from nearcast.streaming.state import EVENT_TIME_COLUMN, read_state, with_event_time

_ZONE_CHANGE_SCHEMA = "client_id string, adv_campaign_id bigint, change bigint"


def count_traffic(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    sink: Sink,
    checkpoint: str,
    window: int = 600,
    metres: int = ZONE_RADIUS_M,
) -> StreamJob:
    """Append fix and client counts per campaign zone for each completed tumbling window of `window` seconds."""

    def write_counts(fixes: DataFrame, batch: Batch) -> None:
        sink.write(
            aggregate_traffic_by_window(fixes, campaigns.read(spark), window, metres),
            batch,
        )

    return build_finalized_fixes_job(spark, pings, checkpoint, write_counts, window)


def alert_with_cooldown(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    sink: Sink,
    checkpoint: str,
    cooldown: int = 600,
    metres: int = ZONE_RADIUS_M,
) -> StreamJob:
    """Alert clients in a campaign's zone, at most once every `cooldown` seconds per client and campaign."""
    state = VersionedTable(
        f"{checkpoint}/cooling",
        "client_id string, adv_campaign_id bigint, alerted_at timestamp",
    )

    def write_alerts(fixes: DataFrame, batch: Batch) -> None:
        previous = state.read_before(spark, batch)
        with materialized(
            build_throttled_alerts(
                fixes, campaigns.read(spark), previous, cooldown, metres
            )
        ) as alerts:
            sink.write(alerts.where(F.col("distance").isNotNull()), batch)
            age_seconds = seconds_between(
                "alerted_at", fixes.agg(F.max("ping_time")).scalar()
            )
            state.write(alerts.where(age_seconds < cooldown).drop("distance"), batch)

    return build_finalized_fixes_job(spark, pings, checkpoint, write_alerts)


def watch_geofences(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    sink: Sink,
    checkpoint: str,
    metres: int = ZONE_RADIUS_M,
) -> StreamJob:
    """Append an 'enter' or 'exit' event whenever a client crosses the boundary of a campaign's zone.

    Zone membership is persisted across batches, so the two events alternate even when campaigns are
    added, moved or removed while the job runs. Each batch writes only its membership changes.
    """
    membership_table = UpsertTable(f"{checkpoint}/zones", net_changes)

    def write_transitions(fixes: DataFrame, batch: Batch) -> None:
        membership = membership_table.unmerged_before(spark, batch) or create_empty_df(
            spark, _ZONE_CHANGE_SCHEMA
        )
        with materialized(campaigns.read(spark).select("id", *SITE)) as sites, cached(
            get_first_fixes(fixes)
        ) as first_fixes:
            events = detect_initial_transitions(
                first_fixes, sites, membership, metres
            ).union(detect_zone_transitions(fixes, sites, metres))
            with materialized(events) as transitions:
                sink.write(transitions, batch)
                changes = transitions.selectExpr(
                    *PRESENCE_KEY, "if(transition = 'enter', 1, -1) AS change"
                )
                # Use a fixed writer ID: the final batch has its own ID but must continue the same table.
                membership_table.write(changes, Batch("zones", batch.number))

    return build_finalized_fixes_job(spark, pings, checkpoint, write_transitions)


def sessionize(
    spark: SparkSession,
    pings: StreamSource,
    sink: Sink,
    checkpoint: str,
    gap: int = 600,
) -> StreamJob:
    """Group each client's fixes into sessions, appending each after more than `gap` seconds of inactivity."""

    def merge_sessions(df: DataFrame, session_window: Column) -> DataFrame:
        sessions = df.groupBy(session_window, "client_id").agg(
            F.min("started_at"), F.max("ended_at"), F.sum("fixes")
        )
        return sessions.drop("session_window").toDF(
            "client_id", "started_at", "ended_at", "fixes"
        )

    def init_sessions(fixes: DataFrame) -> DataFrame:
        return fixes.withColumns(
            {
                "started_at": F.col("ping_time"),
                "ended_at": F.col("ping_time"),
                "fixes": F.lit(1),
            }
        )

    def flush(batch: Batch) -> None:
        path = f"{checkpoint}/sessions"
        sessions = read_state(spark, path, operator=0).select("value.*")
        sessions = sessions.select("client_id", "min", "max", "sum").toDF(
            *output_df.columns
        )
        partial_sessions = sessions.union(
            init_sessions(read_state(spark, path, operator=1).select("key.*")).select(
                *output_df.columns
            )
        )
        gap_duration = F.make_interval(
            secs=seconds_between("started_at", "ended_at") + gap
        )
        sink.write(
            merge_sessions(
                partial_sessions, F.session_window("started_at", gap_duration)
            ),
            batch,
        )

    watermarked = with_event_time(
        _stream_timely_pings(spark, pings), "ping_time", TIMELY_SPREAD_SECONDS
    )
    unique_pings = (
        watermarked.select(EVENT_TIME_COLUMN, *PING_KEY)
        .groupBy(EVENT_TIME_COLUMN, *PING_KEY)
        .count()
    )
    output_df = merge_sessions(
        init_sessions(unique_pings),
        F.session_window(EVENT_TIME_COLUMN, f"{gap} seconds"),
    )
    # Merge sessions within each partition to pre-aggregate high-volume clients before the shuffle.
    conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return StreamJob(
        checkpoint,
        Stage(
            "sessions", output_df, sink.write, stateful=True, close=flush, settings=conf
        ),
    )


def build_finalized_fixes_job(
    spark: SparkSession,
    pings: StreamSource,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    window: int = 1,
) -> StreamJob:
    """Build a job that passes each fix to `batch_handler` once, with batches in strict event-time order.

    All fixes in a tumbling window of `window` seconds are emitted in the same batch. Only fixes that
    are not yet finalized are buffered, regardless of backlog size.
    """
    timely_pings = _stream_timely_pings(spark, pings)
    buffer_table = VersionedTable(f"{checkpoint}/held", timely_pings.schema)
    clock = StreamClock(checkpoint)

    def is_finalized(max_event_time: int) -> Column:
        return (
            F.unix_seconds("ping_time")
            < (max_event_time - TIMELY_SPREAD_SECONDS + 1) // window * window
        )

    def emit_finalized_fixes(batch_df: DataFrame, batch: Batch) -> None:
        unique_pings = first_per_key(
            batch_df.union(buffer_table.read_before(spark, batch)),
            PING_KEY,
            ARRIVAL_ORDER,
        )
        with materialized(unique_pings, reader=spark) as fixes:
            clock_before, clock_after = clock.advance(fixes, "ping_time", batch)
            buffer_table.write(
                fixes.where(~is_finalized(clock_after)).hint("rebalance"), batch
            )
            finalized_fixes = fixes.where(
                is_finalized(clock_after) & ~is_finalized(clock_before)
            ).select(*FIX_COLUMNS)
            if not finalized_fixes.isEmpty():
                batch_handler(finalized_fixes, batch)

    def flush(batch: Batch) -> None:
        batch_handler(buffer_table.read(spark).select(*FIX_COLUMNS), batch)

    return StreamJob(
        checkpoint, Stage("settle", timely_pings, emit_finalized_fixes, close=flush)
    )


def _stream_timely_pings(spark: SparkSession, pings: StreamSource) -> DataFrame:
    return (
        decode_pings(pings.stream(spark))
        .where(is_timely())
        .select(*FIX_COLUMNS, *ARRIVAL_ORDER)
    )
