"""Jobs that decode, deduplicate and store the location stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT
from nearcast.functions.times import utc_date
from nearcast.plans.pings import (
    FIX_COLUMNS,
    LATENESS_SECONDS,
    PING_KEY,
    accepted,
    decode_pings,
    filter_identified,
    rejected,
    repair_pings,
    validate_pings,
    to_fixes,
    to_ping_records,
)
from nearcast.schemas import ARRIVAL_ORDER, RECORD_ID_COLUMNS
from nearcast.scratch import cached
from nearcast.sources.base import Batch, Sink, StreamSource
from nearcast.sources.tables import DatePartitionedTable
from nearcast.streaming.job import Stage, StreamJob
from nearcast.streaming.memory import PingDeduplicator


def decode(
    spark: SparkSession,
    pings: StreamSource,
    sink: Sink,
    checkpoint: str,
    unit: str = "s",
    keep_fraction: bool = False,
) -> StreamJob:
    """Append every record as a typed ping with a parsed timestamp, and print the output schema."""
    decoded_pings = decode_pings(pings.stream(spark), unit, keep_fraction)
    output_df = decoded_pings.select(
        "client_id", F.col("ping_time").alias("timestamp"), *CLIENT
    )
    output_df.printSchema()
    return StreamJob(checkpoint, Stage("decode", output_df, sink.write))


def deduplicate(
    spark: SparkSession,
    pings: StreamSource,
    sink: Sink,
    checkpoint: str,
    lateness: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append one row per client and second. After `lateness` seconds, a key expires and is rejected as late."""
    deduplicator = PingDeduplicator(checkpoint, lateness)

    def write_new_pings(batch_df: DataFrame, batch: Batch) -> None:
        with deduplicator.first_arrivals(batch_df, batch) as new_pings:
            sink.write(new_pings.select("client_id", "ping_time"), batch)

    ping_keys = filter_identified(decode_pings(pings.stream(spark))).select(
        *PING_KEY, *ARRIVAL_ORDER
    )
    return StreamJob(checkpoint, Stage("deduplicate", ping_keys, write_new_pings))


def recover(
    spark: SparkSession,
    pings: StreamSource,
    topic: Sink,
    quarantine: Sink,
    checkpoint: str,
    report: Sink | None = None,
) -> StreamJob:
    """Repair invalid pings and publish them to `topic`. Quarantine unrecoverable ones with their raw value.

    `report` receives one row per invalid ping, recovered or not. Reruns skip records already checkpointed.
    """

    def route_pings(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            topic.write(to_ping_records(batch_df.where("recovered")), batch)
            quarantine.write(
                batch_df.where("NOT recovered").select(*RECORD_ID_COLUMNS, "raw_value"),
                batch,
            )
            if report:
                report.write(
                    batch_df.select(*RECORD_ID_COLUMNS, *FIX_COLUMNS, "recovered"),
                    batch,
                )

    return StreamJob(
        checkpoint,
        Stage("recover", repair_pings(decode_pings(pings.stream(spark))), route_pings),
    )


def archive(
    spark: SparkSession,
    pings: StreamSource,
    path: str,
    quarantine: Sink,
    checkpoint: str,
) -> StreamJob:
    """Store each fix exactly once in a date-partitioned table at `path`, and quarantine invalid records.

    Pings can arrive days late, beyond any practical watermark. Each batch is instead deduplicated
    against the time ranges it overlaps in the archive itself.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            fixes = to_fixes(accepted(batch_df), *ARRIVAL_ORDER)
            get_archive_table(path).insert_missing(
                fixes.withColumn("ping_date", utc_date("ping_time"))
            )
            quarantine.write(rejected(batch_df), batch)

    return StreamJob(
        checkpoint,
        Stage(
            "archive", validate_pings(decode_pings(pings.stream(spark))), write_batch
        ),
    )


def get_archive_table(path: str) -> DatePartitionedTable:
    schema = (
        "client_id string, ping_time timestamp, lat double, lon double, "
        "msg_timestamp timestamp, msg_partition int, msg_offset bigint, ping_date date"
    )
    return DatePartitionedTable(path, schema, "ping_date", PING_KEY, "ping_time")
