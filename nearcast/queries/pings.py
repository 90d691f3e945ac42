"""Queries that decode, clean, archive and audit the location ping topic."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.plans import pings
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs, run_replay
from nearcast.sources.replay import ReplaySource
from nearcast.streaming import pings as ping_jobs
from nearcast.streaming import upserts


def ping_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all available records in the location topic into typed pings in a single streaming run."""
    outputs = RunOutputs(spark, "decoded-pings")
    decoded = outputs.table("pings")
    ping_jobs.decode(
        spark, ExportDataset(spark, data_dir).ping_topic, decoded, outputs.checkpoint
    ).drain()
    return decoded.read(spark)


PING_DECODE_STREAM_SQL = f"""
WITH {sql.PINGS_CTE} SELECT client_id, ping_time AS "timestamp", lat, lon FROM pings
"""


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into a table of valid pings and a quarantine table, and return the quarantined records."""
    outputs = RunOutputs(spark, "screened-pings")
    quarantine = outputs.table("quarantine")
    batch.screen_ping_topic(
        spark,
        ExportDataset(spark, data_dir).ping_topic,
        outputs.table("pings"),
        quarantine,
    )
    return quarantine.read(spark)


PING_QUARANTINE_SQL = f"""
WITH {sql.PINGS_CTE}
SELECT msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type({sql.last_field_value("timestamp")}) <> 'NULL' AND "timestamp" IS NULL
              OR json_type({sql.last_field_value("lat")}) <> 'NULL' AND lat IS NULL
              OR json_type({sql.last_field_value("lon")}) <> 'NULL' AND lon IS NULL THEN 'wrong_type'
            WHEN client_id IS NULL OR "timestamp" IS NULL OR lat IS NULL OR lon IS NULL THEN 'missing_field'
            WHEN ping_time IS NULL THEN 'bad_time'
            WHEN NOT ({sql.VALID_POSITION}) THEN 'bad_position' END AS reason,
       body AS raw_value
FROM pings WHERE reason IS NOT NULL
"""


def rejected_ping_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish recoverable invalid pings, quarantine the rest, and return each ping's recovery status."""
    source = ExportDataset(spark, data_dir).ping_topic
    outputs = RunOutputs(spark, "recovered-pings")
    report = outputs.table("report")
    ping_jobs.recover(
        spark,
        source,
        outputs.topic("pings"),
        outputs.table("quarantine"),
        outputs.checkpoint,
        report,
    ).drain()
    return report.read(spark)


def _repair_number_sql(name: str, fallback_name: str) -> str:
    value = f"if(list_contains(field_names, '{name}'), {sql.last_field_value(name)}, {sql.last_field_value(fallback_name)})"
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    is_decimal = f"regexp_full_match({value} ->> '$', '-?[0-9]+([.][0-9]+)?')"
    return f"CASE WHEN {is_number} OR {is_decimal} THEN try_cast({value} ->> '$' AS DOUBLE) END"


REJECTED_PING_RECOVERY_SQL = f"""
WITH {sql.PINGS_CTE},
mended AS (
    SELECT msg_partition, msg_offset, if(doc IS NULL, NULL, coalesce(client_id, decode(msg_key))) AS client_id,
           {_repair_number_sql("timestamp", "timestamp")} AS reading,
           trunc(if(reading >= 253402300800, reading / 1000, reading)) AS whole,
           {_repair_number_sql("lat", "Lat")} AS lat, {_repair_number_sql("lon", "lng")} AS lon
    FROM pings WHERE ({sql.IS_VALID_PING}) IS NOT TRUE)
SELECT msg_partition, msg_offset, client_id,
       CASE WHEN whole BETWEEN -62135596800 AND 253402300799
            THEN make_timestamptz(whole::BIGINT * 1000000) END AS ping_time,
       lat, lon, ({sql.IS_VALID_PING}) IS TRUE AS recovered
FROM mended
"""


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ping history, keeping the first arrival per client and second."""
    return pings.dedup_pings(ExportDataset(spark, data_dir).pings())


PING_DEDUP_SQL = f"""
WITH {sql.PINGS_CTE}
SELECT client_id, ping_time, lat, lon, msg_partition, msg_offset,
       count(*) OVER (PARTITION BY client_id, ping_time) AS copies
FROM pings QUALIFY row_number() OVER (PARTITION BY client_id, ping_time ORDER BY {sql.ARRIVAL_ORDER_ASC}) = 1
"""


def ping_dedup_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Deduplicate pings by client and second with bounded state. Pings over ten minutes late may be dropped."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).ping_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "distinct-pings")
    deduplicated = outputs.table("pings")
    run_replay(
        ping_jobs.deduplicate(spark, source, deduplicated, outputs.checkpoint), source
    )
    return deduplicated.read(spark)


def ping_archive_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream deduplicated location fixes into a date-partitioned table, and return a daily summary."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).ping_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "ping-archive")
    run_replay(
        ping_jobs.archive(
            spark,
            source,
            outputs.path("fixes"),
            outputs.table("quarantine"),
            outputs.checkpoint,
        ),
        source,
    )
    return pings.summarize_archive(
        ping_jobs.get_archive_table(outputs.path("fixes")).read(spark)
    )


PING_ARCHIVE_STREAM_SQL = f"""
WITH {sql.fixes()}
SELECT {sql.utc_date("ping_time")} AS ping_date, count(*) AS fixes, count(DISTINCT client_id) AS clients,
       count(*) FILTER ({sql.utc_date("msg_timestamp")} > {sql.utc_date("ping_time")}) AS backfilled,
       min(ping_time) AS first_time, max(ping_time) AS last_time
FROM fixes GROUP BY 1
"""


def client_last_position_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert each client's latest position from the ping stream. Late pings never overwrite a newer position."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).ping_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "positions")
    run_replay(
        upserts.track_positions(
            spark, source, outputs.path("current"), outputs.checkpoint
        ),
        source,
    )
    return upserts.read_positions(spark, outputs.path("current"))


CLIENT_LAST_POSITION_STREAM_SQL = f"""
WITH {sql.PINGS_CTE}
SELECT client_id, ping_time, lat, lon, msg_timestamp AS received_at
FROM pings WHERE {sql.IS_VALID_PING} AND epoch_us(ping_time) - epoch_us(msg_timestamp) <= 600000000
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY ping_time DESC, {sql.ARRIVAL_ORDER_ASC}) = 1
"""


def late_ping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late pings that a ten-minute watermark could drop."""
    return pings.find_late_pings(ExportDataset(spark, data_dir).pings())


LATE_PING_AUDIT_SQL = f"""
WITH {sql.PINGS_CTE}
SELECT msg_partition, msg_offset, client_id, ping_time,
       max(ping_time) OVER (ORDER BY {sql.ARRIVAL_ORDER_ASC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       {sql.seconds("newest_seen")} - {sql.seconds("ping_time")} AS behind_seconds
FROM pings WHERE client_id IS NOT NULL AND ping_time IS NOT NULL QUALIFY behind_seconds >= 600
"""


def ping_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of ping-to-broker latency, to help choose the watermark delay."""
    return pings.compute_delay_quantiles(ExportDataset(spark, data_dir).pings())


def heavy_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (client ids with at least 0.1% of all pings) using fixed memory."""
    return pings.find_heavy_hitters(ExportDataset(spark, data_dir).pings())
