"""Tests that micro-batch cost is roughly independent of history size and that hot keys are spread across tasks."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from nearcast import schemas
from nearcast.functions.times import DAY, HOUR
from nearcast.plans.feedback import join_replies_within_day
from nearcast.queries.export import EXPORTED_AT as NOW
from nearcast.sources.tables import ParquetTable
from nearcast.streaming import pings, presence
from nearcast.streaming.advertising import advertise
from nearcast.streaming.memory import PingDeduplicator
from tests.helpers import FileFeed, TopicFeed, make_ping, placed, collect_sorted

HERE, NOWHERE = (48.1, 11.5), (0.0, 0.0)


@pytest.fixture(params=[1, 10])
def history(request, configure):
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}
    )
    return request.param


@pytest.fixture
def campaigns(tmp_path):
    return FileFeed(
        tmp_path / "campaigns", schemas.PLACED_CAMPAIGN_SCHEMA, placed(1, HERE)
    )


@pytest.fixture
def rows_read(monkeypatch):
    """Count the Parquet rows scanned by writes, keyed by source directory name. Counts accumulate until cleared."""
    original_write = DataFrameWriter.parquet
    row_counts = Counter()

    def count_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        leaves = execution.executedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                dir_name = leaf.relation().location().rootPaths().head().getName()
                row_counts[dir_name] += leaf.metrics().apply("numOutputRows").value()
        original_write(
            writer.option("parquet.page.row.count.limit", 100), *args, **kwargs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


def test_ping_deduplication_state_does_not_grow_with_backlog(
    spark, tmp_path, campaigns, history
):
    topic = TopicFeed(tmp_path / "topic")
    topic.send(
        NOW,
        {"client_id": "no time"},
        *[make_ping("ann", NOW - 60 * age, HERE) for age in range(300 * history)],
    )
    advertise(
        spark,
        topic,
        campaigns,
        ParquetTable(f"{tmp_path}/ads"),
        f"{tmp_path}/checkpoint",
    ).drain()
    assert PingDeduplicator(f"{tmp_path}/checkpoint").keys.read(spark).count() == 11


def test_archive_scans_only_batch_time_ranges(spark, tmp_path, history, rows_read):
    topic = TopicFeed(tmp_path / "topic")
    path = f"{tmp_path}/fixes"
    job = pings.archive(
        spark,
        topic,
        path,
        ParquetTable(f"{tmp_path}/quarantine"),
        f"{tmp_path}/checkpoint",
    )
    topic.send(
        NOW,
        *[
            make_ping("ann", NOW - day * DAY + 8 * i, HERE)
            for day in (1, 2)
            for i in range(1000 * history)
        ],
    )
    job.drain()

    topic.send(
        NOW,
        make_ping("ann", NOW - DAY + 8, HERE),
        make_ping("bob", NOW - 2 * DAY + HOUR, HERE),
    )
    job.drain()
    assert pings.get_archive_table(path).read(spark).count() == 2000 * history + 1
    assert 360 <= rows_read["fixes"] <= 600


def test_geofences_write_state_only_for_clients_that_moved(
    spark, tmp_path, campaigns, history
):
    def count_zone_state_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("checkpoint/zones/**/*.parquet")
        )

    topic = TopicFeed(tmp_path / "topic")
    job = presence.watch_geofences(
        spark,
        topic,
        campaigns,
        ParquetTable(f"{tmp_path}/out"),
        f"{tmp_path}/checkpoint",
    )
    topic.send(
        NOW, *[make_ping(f"client-{i}", NOW, HERE) for i in range(3000 * history)]
    )
    topic.send(
        NOW + HOUR,
        make_ping("client-1", NOW + HOUR, NOWHERE),
        make_ping("client-2", NOW + HOUR, HERE),
    )
    job.drain()
    assert count_zone_state_rows() == 3000 * history
    assert ParquetTable(f"{job.checkpoint}/held").read(spark).count() == 2
    job.finish()
    assert count_zone_state_rows() == 3000 * history + 1


def test_reply_join_distributes_hot_key_across_partitions(spark):
    events_df = spark.range(9_000).selectExpr(
        "id % 2 = 0 AS is_reply",
        "id",
        "'lunch' AS adv_campaign_id",
        "if(id % 3 = 0, 'busy', string(id div 6)) AS client_id",
        "timestamp_seconds(0) AS time",
        "'tasty' AS feedback",
        "true AS is_new",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(
            join_replies_within_day(events_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1500**2 + 1500 * 4
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )
