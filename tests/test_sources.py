"""Tests for tables, topics, replay sources and scratch storage."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from nearcast import batch, scratch
from nearcast.sources.base import Batch
from nearcast.sources.console import Console, preview
from nearcast.sources.replay import ReplaySource
from nearcast.sources.tables import (
    DatePartitionedTable,
    NumberedTable,
    ParquetTable,
    UpsertTable,
    VersionedTable,
)
from nearcast.sources.text import TextFeed
from nearcast.sources.topics import FolderTopic, KafkaTopic, build_sasl_options
from tests.helpers import make_df, collect_sorted


def test_parquet_write_is_atomic_and_idempotent(spark, tmp_path):
    table = ParquetTable(str(tmp_path))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id"),
            Batch("job", 0),
        )
    assert not list(tmp_path.iterdir())

    for batch_id in (Batch("job", 0), Batch("job", 0), Batch("another_job", 0)):
        table.write(spark.range(1), batch_id)
    assert collect_sorted(table.read(spark)) == [(0,), (0,)]


def test_versioned_table_reads_latest_version_and_retains_earlier_runs(spark, tmp_path):
    VersionedTable(str(tmp_path)).write(spark.range(1), Batch("job", 0))
    table = VersionedTable(str(tmp_path), "id long")
    for batch_number in range(1, 6):
        table.write(
            spark.range(batch_number, batch_number + 1), Batch("job", batch_number)
        )

    assert [stored_batch.number for stored_batch in table.batches(spark)] == [
        0,
        3,
        4,
        5,
    ]
    assert collect_sorted(table.read(spark)) == [(5,)]
    assert collect_sorted(table.read_before(spark, Batch("job", 5))) == [(4,)]
    assert collect_sorted(table.read_before(spark, Batch("job", 0))) == []
    with pytest.raises(ValueError, match="does not belong"):
        table.write(spark.range(1), Batch("stranger", 2))


def test_upsert_is_idempotent_for_pending_and_merged_batches(spark, tmp_path):
    def open_table():
        def merge(df):
            return df.groupBy("key").agg(F.sum("total").alias("total"))

        return UpsertTable(str(tmp_path), merge, merge_share=100, most_pending=2)

    updates_df = make_df(spark, [("a", 1), ("a", 1)], "key string, total long")
    for batch_number in (0, 0, 1, 1, 2, 2, 3):
        open_table().write(updates_df, Batch("job", batch_number))
        assert collect_sorted(open_table().read(spark)) == [
            ("a", 2 * (batch_number + 1))
        ]
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().write(updates_df, Batch("stranger", 9))


def test_auto_increment_ids_are_contiguous_across_writes(spark, tmp_path):
    table = NumberedTable(ParquetTable(str(tmp_path)))
    for run in range(2):
        table.write(spark.range(20).select(F.lit(run).alias("run")), Batch.fresh())
    ids, runs = zip(*collect_sorted(table.read(spark)))
    assert ids == tuple(range(1, 41))
    assert runs == (0,) * 20 + (1,) * 20


def test_topic_offsets_are_contiguous_across_writes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for size in (30, 0, 3):
        topic.write(
            spark.range(size).selectExpr("'key' AS msg_key", "string(id) AS msg_value"),
            Batch.fresh(),
        )
    assert collect_sorted(topic.read(spark), "msg_offset") == [
        (offset,) for offset in range(33)
    ]


def test_date_partitioned_table_inserts_only_missing_keys(spark, tmp_path):
    schema = "key int, note string, day date"
    table = DatePartitionedTable(str(tmp_path), schema, "day", ["key"])
    table.insert_missing(make_df(spark, [(1, "first", 0)], schema))
    table.insert_missing(
        make_df(spark, [(1, "again", 0), (2, "late", 0), (3, "new", 1)], schema)
    )
    assert collect_sorted(table.read(spark), "note") == [
        ("first",),
        ("late",),
        ("new",),
    ]
    assert sorted(folder.name for folder in tmp_path.glob("day=*")) == [
        "day=1970-01-01",
        "day=1970-01-02",
    ]


def test_topic_round_trip_preserves_lines_and_per_key_order(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    keys = ["hot", "hot", "ключ", "", "k"]
    lines = [f"{keys[i % 5]}:{i}: 🍜" for i in range(300)]
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)
    for filename, file_lines in {"first": lines[:200], "second": lines[200:]}.items():
        (tmp_path / filename).write_text("\n".join(file_lines), encoding="utf-8")
        batch.publish_lines(spark, TextFeed(str(tmp_path / filename)), topic)
    batch.export_lines(spark, topic, str(tmp_path / "dump"))

    exported = [
        (file.parent, line)
        for file in sorted(tmp_path.glob("dump/*/part-*"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    for key in keys:
        partitions, actual_lines = zip(
            *[entry for entry in exported if entry[1].startswith(f"{key}:")]
        )
        assert len(set(partitions)) == 1
        assert list(actual_lines) == [
            line for line in lines if line.startswith(f"{key}:")
        ]


def test_snapshot_does_not_overwrite_existing_path(spark, awkward_dir, tmp_path):
    topic = FolderTopic(f"{awkward_dir}/campaign_topic.parquet")
    path = str(tmp_path / "copy")
    batch.snapshot(spark, topic, path)
    with pytest.raises(PySparkException, match="already exists"):
        batch.snapshot(spark, topic, path)
    assert collect_sorted(FolderTopic(path).read(spark)) == collect_sorted(
        topic.read(spark)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_replay_order_and_batch_sizes_are_independent_of_partitioning(
    spark, partitions
):
    archive_df = spark.range(0, 1200, 1, partitions).selectExpr(
        "id", "id * 7 % 600 AS arrival"
    )
    replay = ReplaySource(archive_df, 4, "arrival")
    cumulative_counts = []
    while replay.advance():
        arrivals = [
            arrival for (arrival,) in collect_sorted(replay.read(spark), "arrival")
        ]
        assert arrivals == [i // 2 for i in range(len(arrivals))]
        cumulative_counts.append(len(arrivals))
    assert cumulative_counts == [300, 600, 900, 1200]
    assert collect_sorted(replay.read(spark)) == collect_sorted(archive_df)


def test_sasl_options_escape_password():
    # These are dummy credentials.
    options = build_sasl_options("someone", 'a"b\\c', ca_file="/etc/ca.pem")
    assert options.pop("kafka.sasl.jaas.config").endswith(
        r'required username="someone" password="a\"b\\c";'
    )
    assert options == {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.location": "/etc/ca.pem",
    }


@pytest.mark.parametrize(
    ("reader", "method"), [(DataFrameReader, "read"), (DataStreamReader, "stream")]
)
def test_kafka_read_forwards_options_and_renames_columns(
    spark, monkeypatch, reader, method
):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    record = (b"k", b"v", "pings", 1, 2, 3, 0)
    captured_options = {}
    monkeypatch.setattr(
        reader,
        "load",
        lambda self, **options: captured_options.update(options)
        or make_df(spark, [record], schema),
    )

    records_df = getattr(
        KafkaTopic("broker.example:9093", "pings", {"minPartitions": "64"}), method
    )(spark)
    assert captured_options == {
        "format": "kafka",
        "subscribe": "pings",
        "kafka.bootstrap.servers": "broker.example:9093",
        "minPartitions": "64",
    }
    assert records_df.schema == FolderTopic("anywhere").schema
    assert collect_sorted(records_df) == [record]


def test_kafka_write_publishes_each_key_in_order_from_one_task(
    spark, scattered, monkeypatch, tmp_path
):
    original_save = DataFrameWriter.save
    captured_options = {}

    def save_to_files(writer, **options):
        captured_options.update(options)
        original_save(writer, str(tmp_path), "json", "append")

    monkeypatch.setattr(DataFrameWriter, "save", save_to_files)
    df = spark.range(60).selectExpr("59 - id AS sequence", "string(id % 3) AS msg_key")
    # The JSON writer Base64-encodes binary columns, so these values are written as the sequence number.
    df = df.withColumn("msg_value", F.expr("unbase64(lpad(sequence, 4, '0'))"))
    KafkaTopic("broker.example:9093", "results").write(df, Batch.fresh())

    published_sequences = {}
    for file in tmp_path.glob("part-*"):
        for record in map(json.loads, file.read_text().splitlines()):
            published_sequences.setdefault((file, record["key"]), []).append(
                int(record["value"])
            )
    assert sorted(published_sequences.values()) == [
        list(range(start, 60, 3)) for start in range(3)
    ]
    assert (captured_options["format"], captured_options["topic"]) == (
        "kafka",
        "results",
    )


def test_console_sink_does_not_truncate_and_preview_shows_ten_rows(spark, capsys):
    df = spark.range(30).selectExpr("repeat('x', 50) AS text")
    Console().write(df, Batch("job", 4))
    assert "x" * 50 in capsys.readouterr().out
    preview(df)
    assert capsys.readouterr().out.count("|xxx") == 10


def test_scratch_table_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_materialize_result_deletes_only_intermediate_tables(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(
            scratch.materialize(input_df.selectExpr("id + 1 AS id"))
        )
        return intermediate_dfs[0]

    assert collect_sorted(
        scratch.materialize_result(compute).union(input_df), "sum(id)"
    ) == [(9,)]
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()
