"""Tests for streaming jobs across micro-batches, restarts, failures and late data."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from nearcast import schemas
from nearcast.functions.times import DAY, HOUR, MAX_EPOCH_SECONDS
from nearcast.operators.radius_join import join_within_radius
from nearcast.plans.pings import decode_pings
from nearcast.queries.export import EXPORTED_AT as NOW
from nearcast.sources.console import Console
from nearcast.sources.tables import ParquetTable
from nearcast.sources.topics import FolderTopic
from nearcast.streaming import pings, presence, upserts
from nearcast.streaming.advertising import advertise, log_advertisements
from nearcast.streaming.drills import FailOnceSink
from nearcast.streaming.job import Stage, StreamJob
from nearcast.streaming.memory import PingDeduplicator
from nearcast.streaming.replies import match_replies, get_reply_history_table
from tests.helpers import (
    FileFeed,
    TopicFeed,
    make_campaign_message,
    make_ping,
    placed,
    collect_sorted,
)

HERE = (48.1, 11.5)
THERE = (52.5, 13.4)
NOWHERE = (0.0, 0.0)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(params=["state on disk", "state in memory"])
def either_store(request, configure):
    if request.param == "state in memory":
        provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        configure({"spark.sql.streaming.stateStore.providerClass": provider})


@pytest.fixture
def topic(tmp_path):
    return TopicFeed(tmp_path / "topic")


@pytest.fixture
def campaigns(tmp_path):
    return FileFeed(
        tmp_path / "campaigns", schemas.PLACED_CAMPAIGN_SCHEMA, placed(1, HERE)
    )


@pytest.fixture
def subscribers(tmp_path):
    return FileFeed(
        tmp_path / "subscribers", schemas.SUBSCRIBER_SCHEMA, ("ann", "diner")
    )


@pytest.fixture
def sink(tmp_path):
    return ParquetTable(str(tmp_path / "sink"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def count_dedup_keys(job, spark):
    job.drain()
    return PingDeduplicator(job.checkpoint).keys.read(spark).count()


def make_notification_row(notification_id, sent_at):
    return (
        notification_id,
        *make_campaign_message("lunch", "diner", 0, 1).values(),
        "ann",
        sent_at,
        None,
    )


def seconds_since_now_sql(column):
    return f"unix_seconds({column}) - {NOW}"


def test_failed_job_stops_and_resumes_from_checkpoint(
    spark, topic, sink, checkpoint, capsys
):
    topic.send(NOW, make_ping("ann", NOW + 0.9, HERE))
    with pytest.raises(StreamingQueryException, match="rehearsed outage"):
        pings.decode(spark, topic, FailOnceSink(sink), checkpoint).drain()
    assert not spark.streams.active
    assert "timestamp: timestamp" in capsys.readouterr().out

    topic.send(NOW, {"client_id": 5})
    for _ in range(2):
        pings.decode(spark, topic, sink, checkpoint).drain()
    assert collect_sorted(sink.read(spark)) == [
        ("5", None, None, None),
        ("ann", NOW * 10**6, *HERE),
    ]


def test_deduplication_evicts_expired_keys_without_emitting_duplicates(
    spark, topic, sink, checkpoint
):
    job = pings.deduplicate(spark, topic, sink, checkpoint)
    topic.send(NOW, *[make_ping("ann", NOW + step / 2, HERE) for step in range(6)])
    assert count_dedup_keys(job, spark) == 3
    topic.send(
        NOW + HOUR,
        make_ping("ann", NOW, HERE),
        make_ping("ann", NOW - 500, HERE),
        make_ping("ann", NOW + HOUR, HERE),
    )
    assert count_dedup_keys(job, spark) == 1
    topic.send(
        NOW + HOUR + 1, make_ping("ann", NOW, HERE), make_ping("ann", NOW + 5, HERE)
    )
    job.drain()
    assert collect_sorted(sink.read(spark), seconds_since_now_sql("ping_time")) == [
        (-500,),
        (0,),
        (1,),
        (2,),
        (HOUR,),
    ]


def test_far_future_timestamp_does_not_mark_other_pings_late(
    spark, topic, sink, checkpoint
):
    for client in ("ann", "bob"):
        topic.send(
            NOW,
            make_ping("faulty", MAX_EPOCH_SECONDS, HERE),
            make_ping(client, NOW, HERE),
        )
        pings.deduplicate(spark, topic, sink, checkpoint).drain()
    assert collect_sorted(sink.read(spark), "client_id") == [
        ("ann",),
        ("bob",),
        ("faulty",),
    ]


def test_future_ping_retry_is_still_deduplicated_within_a_day_of_event_time(
    spark, topic, sink, checkpoint
):
    future_time = int(time.time()) + DAY + 3
    for arrival in (
        future_time - DAY - 3,
        future_time - DAY + 3,
        future_time,
        future_time + HOUR,
        future_time + DAY,
    ):
        topic.send(
            arrival,
            make_ping("early", future_time, HERE),
            make_ping("punctual", arrival, HERE),
        )
        pings.deduplicate(spark, topic, sink, checkpoint).drain()
    assert (
        collect_sorted(sink.read(spark), "client_id")
        == [("early",)] + [("punctual",)] * 5
    )


def test_three_hour_clock_skew_does_not_block_advertising(
    spark, topic, campaigns, sink, checkpoint
):
    for client, event_time in [("fast", NOW + 3 * HOUR), ("ann", NOW), ("bob", NOW)]:
        topic.send(NOW, make_ping(client, event_time, HERE))
        advertise(spark, topic, campaigns, sink, checkpoint).drain()
    assert collect_sorted(sink.read(spark), "client_id") == [
        ("ann",),
        ("bob",),
        ("fast",),
    ]


def test_deduplication_loses_no_rows_on_batch_replay(spark, topic, sink, checkpoint):
    for client in ("ann", "bob"):
        topic.send(NOW, make_ping("ann", NOW, HERE), make_ping(client, NOW + 1, HERE))
        failing_sink = FailOnceSink(sink)
        failing_sink.drain_through(
            pings.deduplicate(spark, topic, failing_sink, checkpoint)
        )
    assert collect_sorted(
        sink.read(spark), "client_id", seconds_since_now_sql("ping_time")
    ) == [("ann", 0), ("ann", 1), ("bob", 1)]


def test_logs_all_advertisements_and_limits_console_to_twenty_rows(
    spark, topic, campaigns, sink, checkpoint, capsys
):
    topic.send(
        NOW,
        make_ping("away", NOW, THERE),
        *[make_ping(f"no-{i:02d}", NOW, HERE) for i in range(30)],
    )
    log_advertisements(spark, topic, campaigns, sink, checkpoint).drain()
    assert capsys.readouterr().out.count("|no-") == 20
    topic.send(
        NOW + 600,
        make_ping("away", NOW, HERE),
        make_ping("no-00", NOW + 1, HERE),
        make_ping("new", NOW, HERE),
    )
    log_advertisements(spark, topic, campaigns, sink, checkpoint).drain()
    logged = collect_sorted(
        sink.read(spark), "client_id", seconds_since_now_sql("served_at")
    )
    assert logged == [("new", 600), *[(f"no-{i:02d}", 0) for i in range(30)]]


def test_repaired_pings_are_published_well_formed_and_only_once(
    spark, topic, sink, checkpoint
):
    # The malformed messages are synthetic test data.
    repairable = {
        "client_id": "ann",
        "timestamp": f"{NOW}500",
        "Lat": 48.1,
        "lng": "11.5",
    }
    unrepairable = [
        repairable | {"lat": None},
        repairable | {"lng": "1e1"},
        repairable | {"lng": "11.5\n"},
        "plain",
    ]
    topic.send(NOW, make_ping("bob", NOW, HERE), repairable, *unrepairable)
    repaired_topic = FolderTopic(f"{checkpoint}-repaired")
    for _ in range(2):
        pings.recover(spark, topic, repaired_topic, sink, checkpoint).drain()
    ((key, value),) = collect_sorted(repaired_topic.read(spark), "msg_key", "msg_value")
    assert (key, json.loads(value)) == (b"ann", make_ping("ann", NOW + 0.5, HERE))
    assert [
        json.loads(raw)
        for _, raw in collect_sorted(sink.read(spark), "msg_offset", "raw_value")
    ] == unrepairable


def test_advertises_once_per_client_and_campaign(
    spark, either_store, topic, campaigns, sink, checkpoint
):
    backlog = [
        make_ping("client-1", NOW, HERE),
        make_ping("client-2", NOW, HERE),
        make_ping("early", -5, HERE),
    ]
    topic.send(
        NOW,
        *backlog,
        make_ping("second", NOW, NOWHERE),
        make_ping("second", NOW + 0.5, HERE),
    )
    failing_sink = FailOnceSink(sink)
    failing_sink.drain_through(
        advertise(spark, topic, campaigns, failing_sink, checkpoint)
    )

    campaigns.add(placed(2, THERE))
    duplicates = [
        make_ping("client-1", NOW + 1, HERE),
        make_ping("second", NOW + 0.7, HERE),
    ]
    delayed = [
        make_ping("late", NOW - HOUR, HERE),
        make_ping("intime", NOW - 599, HERE),
    ]
    topic.send(NOW + 9, *duplicates, *delayed, make_ping("client-1", NOW + 2, THERE))
    advertise(spark, topic, campaigns, sink, checkpoint).drain()

    served = collect_sorted(sink.read(spark), "client_id", "adv_campaign_id")
    assert served == [("client", 1), ("client", 2), ("early", 1), ("intime", 1)]


def test_radius_join_accepts_streaming_dataframe(
    spark, topic, campaigns, sink, checkpoint
):
    topic.send(NOW, make_ping("ann", NOW, HERE), make_ping("bob", NOW, THERE))
    joined_df = join_within_radius(
        decode_pings(topic.stream(spark)), campaigns.read(spark), 1000
    )
    StreamJob(checkpoint, Stage("join", joined_df, sink.write)).drain()
    assert collect_sorted(sink.read(spark), "client_id", "id", "distance") == [
        ("ann", 1, 0)
    ]


def test_advertises_again_after_dedup_horizon_expires(
    spark, topic, campaigns, sink, checkpoint
):
    job = advertise(
        spark, topic, campaigns, sink, checkpoint, prefix_length=None, horizon=HOUR
    )
    for client, elapsed in [
        ("client-1", 0),
        ("client-1", 900),
        ("client-2", DAY),
        ("client-1", DAY),
    ]:
        topic.send(NOW + elapsed, make_ping(client, NOW + elapsed, HERE))
        job.drain()
    job.finish()
    served = collect_sorted(
        sink.read(spark), "client_id", seconds_since_now_sql("matched_at")
    )
    assert served == [("client-1", 0), ("client-1", DAY), ("client-2", DAY)]


def test_dedup_horizon_applies_within_single_batch(
    spark, topic, campaigns, sink, checkpoint
):
    visit_times = [day * DAY for day in (0, 3, 6, 9)]
    for elapsed in sorted([*visit_times, 60, 10 * DAY - 1, 11 * DAY - 2, 12 * DAY - 2]):
        topic.send(NOW + elapsed, make_ping("ann", NOW + elapsed, HERE))
    job = advertise(spark, topic, campaigns, sink, checkpoint, horizon=DAY)
    job.drain()
    assert collect_sorted(sink.read(spark), seconds_since_now_sql("matched_at")) == [
        (elapsed,) for elapsed in visit_times
    ]
    job.finish()
    assert collect_sorted(sink.read(spark), seconds_since_now_sql("matched_at"))[
        4:
    ] == [(12 * DAY - 2,)]


def test_long_running_job_cleans_up_intermediate_batches_without_data_loss(
    spark, topic, campaigns, sink, checkpoint
):
    with advertise(spark, topic, campaigns, sink, checkpoint).running() as queries:
        for client in "abcde":
            topic.send(NOW, make_ping(client, NOW, HERE))
            for query in queries:
                query.processAllAvailable()
    assert len(ParquetTable(f"{checkpoint}/matches").batches(spark)) == 2

    topic.send(NOW, make_ping("a", NOW + 1, HERE), make_ping("f", NOW, HERE))
    advertise(spark, topic, campaigns, sink, checkpoint).drain()
    assert collect_sorted(sink.read(spark), "client_id") == [
        (client,) for client in "abcdef"
    ]


def test_state_is_complete_when_sink_reads_partial_batch(
    spark, topic, campaigns, checkpoint, capsys
):
    job = advertise(
        spark, topic, campaigns, Console(rows_shown=1), checkpoint, prefix_length=None
    )
    topic.send(NOW, *[make_ping(f"client-{i}", NOW, HERE) for i in range(20)])
    assert count_state_rows(job.drain()[1]) == count_dedup_keys(job, spark) == 20
    assert capsys.readouterr().out.count("client-") == 1


def test_long_running_job_stops_all_queries_when_one_fails(
    spark, topic, campaigns, sink, checkpoint
):
    topic.send(NOW, make_ping("ann", NOW, HERE))
    with pytest.raises(StreamingQueryException, match="rehearsed outage"):
        advertise(spark, topic, campaigns, FailOnceSink(sink), checkpoint).run_forever()
    assert not spark.streams.active


def test_late_or_future_ping_does_not_overwrite_latest_position(
    spark, topic, sink, checkpoint
):
    for event_time, position in [(NOW, HERE), (NOW - DAY, THERE)]:
        topic.send(
            NOW,
            make_ping("ann", event_time, position),
            make_ping("ann", NOW + 601, NOWHERE),
        )
        upserts.track_positions(spark, topic, sink.path, checkpoint).drain()
    assert collect_sorted(
        upserts.read_positions(spark, sink.path), "client_id", "lat", "lon"
    ) == [("ann", *HERE)]


def test_out_of_order_fix_merges_two_sessions(
    spark, either_store, topic, sink, checkpoint
):
    job = presence.sessionize(spark, topic, sink, checkpoint)
    topic.send(
        NOW + 600, make_ping("ann", NOW, HERE), make_ping("ann", NOW + 1200, HERE)
    )
    job.drain()
    topic.send(NOW + 1200, make_ping("ann", NOW + 600, HERE))
    topic.send(NOW + 2000, make_ping("ann", NOW + 1801, HERE))
    job.drain()
    for _ in range(2):
        job.finish()

    sessions = collect_sorted(
        sink.read(spark),
        seconds_since_now_sql("started_at"),
        seconds_since_now_sql("ended_at"),
        "fixes",
    )
    assert sessions == [(0, 1200, 3), (1801, 1801, 1)]
    with pytest.raises(RuntimeError, match="was finished"):
        job.drain()


def test_cooldown_state_survives_failure(spark, topic, campaigns, sink, checkpoint):
    failing_sink = FailOnceSink(sink)
    job = presence.alert_with_cooldown(
        spark, topic, campaigns, failing_sink, checkpoint
    )
    topic.send(
        NOW + 300, *[make_ping("ann", NOW + elapsed, HERE) for elapsed in (600, 599, 0)]
    )
    topic.send(
        NOW + 1300,
        make_ping("ann", NOW + 1199, HERE),
        make_ping("ann", NOW + 1300, NOWHERE),
    )
    failing_sink.drain_through(job)
    assert collect_sorted(sink.read(spark), seconds_since_now_sql("alerted_at")) == [
        (0,)
    ]
    job.finish()
    assert collect_sorted(sink.read(spark), seconds_since_now_sql("alerted_at")) == [
        (0,),
        (600,),
    ]


def test_geofence_added_around_client_emits_enter_before_exit(
    spark, topic, campaigns, sink, checkpoint
):
    topic.send(NOW, make_ping("ann", NOW, HERE))
    topic.send(
        NOW + HOUR,
        make_ping("ann", NOW + HOUR, HERE),
        make_ping("ann", NOW + HOUR + 1, NOWHERE),
    )
    presence.watch_geofences(spark, topic, campaigns, sink, checkpoint).drain()
    campaigns.add(placed(2, HERE))
    presence.watch_geofences(spark, topic, campaigns, sink, checkpoint).finish()

    transitions = collect_sorted(
        sink.read(spark),
        "adv_campaign_id",
        seconds_since_now_sql("ping_time"),
        "transition",
    )
    assert transitions == [
        (1, 0, "enter"),
        (1, HOUR + 1, "exit"),
        (2, HOUR, "enter"),
        (2, HOUR + 1, "exit"),
    ]


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_reply_delivered_before_and_after_notification_matches_once(
    spark, sink, checkpoint, tmp_path, lateness
):
    reply = (7, "ann", "lunch", (NOW + DAY) * 10**6, "tasty")
    notifications = FileFeed(
        tmp_path / "sent",
        schemas.FEEDBACK_TABLE_SCHEMA,
        make_notification_row(1, NOW - 1),
    )
    replies = FileFeed(tmp_path / "replies", schemas.FEEDBACK_REPLY_SCHEMA, reply)
    match_replies(spark, notifications, replies, sink, checkpoint, lateness).drain()
    notifications.add(make_notification_row(2, NOW))
    replies.add(reply)
    match_replies(spark, notifications, replies, sink, checkpoint, lateness).drain()
    assert collect_sorted(sink.read(spark), "id", "reply_id", "delay_seconds") == [
        (2, 7, DAY)
    ]
    assert collect_sorted(
        get_reply_history_table(checkpoint).read(spark), "id", "feedback"
    ) == [(1, None), (2, None), (7, "tasty")]


def test_allowed_lateness_bounds_notification_and_reply_history(
    spark, sink, checkpoint, tmp_path
):
    notifications = FileFeed(tmp_path / "sent", schemas.FEEDBACK_TABLE_SCHEMA)
    replies = FileFeed(tmp_path / "replies", schemas.FEEDBACK_REPLY_SCHEMA)
    failing_sink = FailOnceSink(sink)
    history_counts = []
    job = match_replies(
        spark, notifications, replies, failing_sink, checkpoint, "1 hour"
    )
    for batch_index in range(4):
        notifications.add(
            make_notification_row(batch_index, NOW + 10 * DAY * batch_index)
        )
        replies.add(
            *[
                (i, "ann", "lunch", (NOW + 10 * DAY * i) * 10**6, "tasty")
                for i in (0, batch_index)
            ]
        )
        failing_sink.drain_through(job)
        history_counts += collect_sorted(
            get_reply_history_table(checkpoint).read(spark),
            "count_if(is_reply)",
            "count_if(NOT is_reply)",
        )
    assert history_counts == [(1, 1), (2, 2), (2, 2), (2, 2)]
    assert collect_sorted(sink.read(spark), "id", "reply_id") == [
        (batch_index, batch_index) for batch_index in range(4)
    ]
