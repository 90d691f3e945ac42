"""Decode raw location records into fixes, and report on the feed's data quality.

A *ping* is a decoded record. It is *usable* if it has a client ID, a timestamp and a valid position.
*Fixes* are usable pings deduplicated by client and second, keeping the first to arrive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT, is_valid
from nearcast.functions.messages import DECODE_ERROR, decode_utf8, parse_numeric_fields
from nearcast.functions.times import (
    MAX_EPOCH_SECONDS,
    epoch_to_timestamp,
    seconds_between,
    utc_date,
)
from nearcast.operators.decode import decode_json
from nearcast.operators.dedup import first_per_key
from nearcast.operators.ordered import with_exclusive_prefix_max
from nearcast.schemas import (
    ANONYMOUS_CLIENT_ID,
    ARRIVAL_ORDER,
    CLIENT_PING_SCHEMA,
    RECORD_ID_COLUMNS,
)

LATENESS_SECONDS = 600
# A timely ping lags the maximum event time of earlier timely pings by less than this.
TIMELY_SPREAD_SECONDS = 2 * LATENESS_SECONDS + 1

# The timestamp comes first because Spark's sort compares a prefix of the first key, and timestamps rarely tie.
PING_KEY = ("ping_time", "client_id")
FIX_COLUMNS = ("client_id", "ping_time", *CLIENT)

# Known producer aliases for each numeric field, with the canonical name first.
_FIELD_ALIASES = {
    "timestamp": ["timestamp"],
    "lat": ["lat", "Lat"],
    "lon": ["lon", "lng"],
}


def decode_pings(
    records: DataFrame, unit: str = "s", keep_fraction: bool = False
) -> DataFrame:
    """Return one ping per record, even if malformed, with the decoded fields, `ping_time` and the input columns."""
    pings = decode_json(records, CLIENT_PING_SCHEMA, keep=records.columns)
    return pings.withColumn(
        "ping_time", epoch_to_timestamp("timestamp", unit, keep_fraction)
    )


def filter_identified(pings: DataFrame) -> DataFrame:
    """Keep pings with a client ID and a timestamp, regardless of position validity."""
    return pings.dropna(subset=PING_KEY)


def is_usable() -> Column:
    return F.expr("client_id IS NOT NULL AND ping_time IS NOT NULL") & is_valid(CLIENT)


def delay_seconds() -> Column:
    """Return the delay from event time to broker arrival; negative if the client's clock runs ahead."""
    return F.expr("(unix_micros(msg_timestamp) - unix_micros(ping_time)) / 1000000")


def is_timely() -> Column:
    """Check that a ping is usable and its absolute delay is within the lateness threshold."""
    return is_usable() & (F.abs(delay_seconds()) <= LATENESS_SECONDS)


def to_fixes(pings: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate usable pings by client and second, keeping the first to arrive."""
    usable_pings = pings.where(is_usable()).select(*FIX_COLUMNS, *ARRIVAL_ORDER)
    return first_per_key(usable_pings, PING_KEY, ARRIVAL_ORDER).select(
        *FIX_COLUMNS, *extra_columns
    )


def drop_anonymous(fixes: DataFrame) -> DataFrame:
    return fixes.where(F.col("client_id") != ANONYMOUS_CLIENT_ID)


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Keep the first ping to arrive per client and second, usable or not, with the group's row count as `copies`."""
    projected = pings.select(*FIX_COLUMNS, *ARRIVAL_ORDER)
    return first_per_key(
        projected, PING_KEY, ARRIVAL_ORDER, F.count("*").alias("copies")
    ).drop("msg_timestamp")


def latest_positions(pings: DataFrame) -> DataFrame:
    """Return each client's latest fix, retaining the arrival order columns so that results can be merged again."""
    usable_pings = pings.where(is_usable()).select(*FIX_COLUMNS, *ARRIVAL_ORDER)
    return first_per_key(
        usable_pings, ["client_id"], [-F.unix_seconds("ping_time"), *ARRIVAL_ORDER]
    )


def validate_pings(pings: DataFrame) -> DataFrame:
    """Tag each unusable ping with its first failure `reason` and its `raw_value`; both are null for usable pings."""
    has_missing_field = F.expr(
        " OR ".join(f"{name} IS NULL" for name in CLIENT_PING_SCHEMA.names)
    )
    reason = F.coalesce(
        DECODE_ERROR,
        F.when(has_missing_field, "missing_field"),
        F.when(F.col("ping_time").isNull(), "bad_time"),
        F.when(~is_valid(CLIENT), "bad_position"),
    )
    raw_value = F.when(reason.isNotNull(), decode_utf8("msg_value"))
    return pings.select(
        *FIX_COLUMNS,
        *ARRIVAL_ORDER,
        reason.alias("reason"),
        raw_value.alias("raw_value"),
    )


def accepted(validated_pings: DataFrame) -> DataFrame:
    return validated_pings.where(F.col("reason").isNull()).drop("reason", "raw_value")


def rejected(validated_pings: DataFrame) -> DataFrame:
    return validated_pings.where(F.col("reason").isNotNull()).select(
        *RECORD_ID_COLUMNS, "reason", "raw_value"
    )


def repair_pings(pings: DataFrame) -> DataFrame:
    """Return the unusable pings with known producer errors corrected, flagging those now usable as `recovered`.

    A missing client ID falls back to the record key, numeric fields may be quoted or aliased, and
    timestamps beyond the year 9999 are treated as milliseconds. Nothing else is inferred, and values
    that are not a single JSON object are not repaired. `timestamp` keeps its fractional seconds.
    """
    numeric_fields = F.col("numbers")
    epoch_seconds = numeric_fields["timestamp"] / F.when(
        numeric_fields["timestamp"] >= MAX_EPOCH_SECONDS + 1, 1000
    ).otherwise(1)
    return (
        pings.where(~is_usable().eqNullSafe(True))
        .withColumn("numbers", parse_numeric_fields("msg_value", _FIELD_ALIASES))
        .select(
            *RECORD_ID_COLUMNS,
            F.when(
                numeric_fields.isNotNull(),
                F.coalesce("client_id", decode_utf8("msg_key")),
            ).alias("client_id"),
            epoch_seconds.alias("timestamp"),
            *[numeric_fields[name].alias(name) for name in CLIENT],
            decode_utf8("msg_value").alias("raw_value"),
        )
        .withColumn("ping_time", epoch_to_timestamp("timestamp"))
        .withColumn("recovered", is_usable().eqNullSafe(True))
    )


def to_ping_records(pings: DataFrame) -> DataFrame:
    """Serialize pings as JSON messages for publishing, keyed by client ID."""
    return pings.select(
        F.col("client_id").alias("msg_key"),
        F.to_json(F.struct(*CLIENT_PING_SCHEMA.names)).alias("msg_value"),
    )


def find_late_pings(
    pings: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return pings at least `lateness_seconds` behind the maximum event time seen before they arrived."""
    arrivals = filter_identified(pings).select("client_id", "ping_time", *ARRIVAL_ORDER)
    return (
        with_exclusive_prefix_max(
            arrivals, [], ARRIVAL_ORDER, F.col("ping_time"), "newest_seen"
        )
        .withColumn("behind_seconds", seconds_between("ping_time", "newest_seen"))
        .where(F.col("behind_seconds") >= lateness_seconds)
        .select(
            *RECORD_ID_COLUMNS,
            "client_id",
            "ping_time",
            "newest_seen",
            "behind_seconds",
        )
    )


def compute_delay_quantiles(
    pings: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute approximate delay percentiles per arrival date, with a rank error of at most 0.01%."""
    delay = delay_seconds()
    daily_stats = (
        pings.where(F.col("ping_time").isNotNull())
        .groupBy(utc_date("msg_timestamp").alias("arrival_date"))
        .agg(
            F.count("*").alias("pings"),
            F.count_if(delay > lateness_seconds).alias("over_limit"),
            F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy=10_000).alias(
                "quantiles"
            ),
        )
    )
    percentiles = {
        name: F.col("quantiles")[i] for i, name in enumerate(["p50", "p90", "p99"])
    }
    return daily_stats.withColumns(percentiles).drop("quantiles")


def find_heavy_hitters(
    pings: DataFrame, share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Return every client with at least `share` of the pings, and none with less than `share - max_error`.

    The frequent-items sketch overestimates by at most `max_error` of all pings and never
    underestimates. Its size depends only on `max_error`. Partial sketches are merged in two stages
    so that no single task has to merge them all.
    """
    # The sketch's error is at most 3.5 / slots, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    top_k = math.ceil(1 / (share - max_error))
    return (
        pings.where(F.col("client_id").isNotNull())
        .select("client_id", (F.spark_partition_id() % 256).alias("lane"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(client_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("pings"),
        )
        # Yields one group, or none for an empty topic, because combining sketches fails on empty input.
        .groupBy(F.col("pings") > 0)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("pings").alias("total_pings"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_pings"
        )
        .toDF("client_id", "approx_pings", "total_pings")
        .where(F.col("approx_pings") / F.col("total_pings") >= share)
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Count fixes, distinct clients and `backfilled` fixes (those arriving on a later day) per archived date."""
    return archive.groupBy("ping_date").agg(
        F.count("*").alias("fixes"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(utc_date("msg_timestamp") > F.col("ping_date")).alias("backfilled"),
        F.min("ping_time").alias("first_time"),
        F.max("ping_time").alias("last_time"),
    )
