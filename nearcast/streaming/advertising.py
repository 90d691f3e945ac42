"""Proximity advertising jobs that turn live positions into one advertisement per client and campaign."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.functions.times import clock, seconds_between
from nearcast.plans.pings import (
    FIX_COLUMNS,
    LATENESS_SECONDS,
    TIMELY_SPREAD_SECONDS,
    decode_pings,
    is_timely,
)
from nearcast.plans.proximity import (
    AD_DEDUP_KEY,
    CLIENT_PREFIX_LENGTH,
    ZONE_RADIUS_M,
    build_advertisements,
    get_closest_matches,
    get_earliest_matches,
    get_match_spans,
    filter_matches_after_gap,
)
from nearcast.schemas import ARRIVAL_ORDER
from nearcast.scratch import materialized
from nearcast.sources.base import Batch, Sink, Source, StreamSource
from nearcast.sources.console import Console
from nearcast.sources.tables import VersionedTable, create_empty_df
from nearcast.sources.tee import TeeSink
from nearcast.streaming.handover import StagingTable
from nearcast.streaming.job import Stage, StreamJob
from nearcast.streaming.memory import PingDeduplicator
from nearcast.streaming.presence import build_finalized_fixes_job
from nearcast.streaming.state import first_seen


def advertise(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    sink: Sink,
    checkpoint: str,
    metres: int = ZONE_RADIUS_M,
    prefix_length: int | None = CLIENT_PREFIX_LENGTH,
    lateness: int = LATENESS_SECONDS,
    horizon: int | None = None,
    now: int | None = None,
) -> StreamJob:
    """Advertise each campaign once to each client who comes within `metres` of it.

    Two queries are linked by a staging table in the checkpoint directory. The first deduplicates pings
    by client and second, joins each batch with the current campaign table, and aggregates to one narrow
    row per client and campaign. The second drops pairs that were already served and enriches the rest
    with the campaign text.

    By default, served pairs stay in state indefinitely. `horizon` sets a TTL in seconds: see `advertise_on_return`.
    """
    if horizon is not None:
        return advertise_on_return(
            spark,
            pings,
            campaigns,
            sink,
            checkpoint,
            horizon,
            metres,
            prefix_length,
            now,
        )

    def match_campaigns(positions: DataFrame) -> DataFrame:
        return get_closest_matches(
            positions, campaigns.read(spark), metres, prefix_length
        )

    def write_ads(pairs: DataFrame, batch: Batch) -> None:
        sink.write(build_advertisements(pairs, campaigns.read(spark)), batch)

    stage, matches = _build_matching_stage(
        decode_pings(pings.stream(spark)), match_campaigns, checkpoint, lateness
    )
    new_pairs = (
        matches.stream(spark)
        .dropDuplicates(AD_DEDUP_KEY)
        .withColumn("created_at", clock(now))
    )
    return StreamJob(
        checkpoint,
        stage,
        Stage("serve", new_pairs, matches.deliver_to(write_ads), stateful=True),
    )


def advertise_on_return(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    sink: Sink,
    checkpoint: str,
    horizon: int,
    metres: int = ZONE_RADIUS_M,
    prefix_length: int | None = CLIENT_PREFIX_LENGTH,
    now: int | None = None,
) -> StreamJob:
    """Advertise on a client's first fix in a campaign's zone, and on the next one after a gap of `horizon` seconds.

    `matched_at` is the time of the triggering fix. Fixes come from `build_finalized_fixes_job`, so results
    are independent of batch boundaries, at the cost of waiting twenty minutes for late data.
    State only retains pairs that matched within the horizon.
    """
    state_table = VersionedTable(
        f"{checkpoint}/seen",
        "client_id string, adv_campaign_id bigint, last_at timestamp",
    )

    def write_ads(fixes: DataFrame, batch: Batch) -> None:
        current_campaigns = campaigns.read(spark)
        with materialized(
            get_match_spans(fixes, current_campaigns, horizon, metres, prefix_length)
        ) as new_spans:
            spans = new_spans.unionByName(
                state_table.read_before(spark, batch), allowMissingColumns=True
            )
            ads = build_advertisements(
                filter_matches_after_gap(spans, horizon), current_campaigns
            )
            sink.write(ads.withColumn("created_at", clock(now)), batch)
            unexpired_spans = spans.where(
                seconds_between("last_at", fixes.agg(F.max("ping_time")).scalar())
                < horizon
            )
            state_table.write(
                unexpired_spans.groupBy(*AD_DEDUP_KEY).agg(
                    F.max("last_at").alias("last_at")
                ),
                batch,
            )

    return build_finalized_fixes_job(spark, pings, checkpoint, write_ads)


def log_advertisements(
    spark: SparkSession,
    pings: StreamSource,
    campaigns: Source,
    log: Sink,
    checkpoint: str,
    metres: int = ZONE_RADIUS_M,
    prefix_length: int | None = CLIENT_PREFIX_LENGTH,
) -> StreamJob:
    """Append each client's first match with each campaign to `log` and print it to the console.

    Uses the first timely matching ping in arrival order, with its arrival time as `served_at`. Results
    are therefore independent of batch boundaries, restarts and wall-clock time.
    """

    def match_campaigns(fixes: DataFrame) -> DataFrame:
        return get_earliest_matches(fixes, campaigns.read(spark), metres, prefix_length)

    timely_pings = decode_pings(pings.stream(spark)).where(is_timely())
    stage, matches = _build_matching_stage(
        timely_pings, match_campaigns, checkpoint, TIMELY_SPREAD_SECONDS
    )
    first_matches = first_seen(matches.stream(spark), AD_DEDUP_KEY, ARRIVAL_ORDER)
    entries = first_matches.select(
        *AD_DEDUP_KEY, "distance", F.col("msg_timestamp").alias("served_at")
    )
    batch_handler = matches.deliver_to(TeeSink(log, Console()).write)
    return StreamJob(
        checkpoint,
        stage,
        Stage("serve", entries, batch_handler, stateful=True, output_mode="update"),
    )


def _build_matching_stage(
    pings: DataFrame,
    match_fn: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    lateness: int,
) -> tuple[Stage, StagingTable]:
    """Return a stage that applies `match_fn` to each batch of deduplicated pings, and its output staging table."""
    spark = pings.sparkSession
    positions = pings.select(*FIX_COLUMNS, *ARRIVAL_ORDER)
    deduplicator = PingDeduplicator(checkpoint, lateness)
    matches = StagingTable(
        spark,
        f"{checkpoint}/matches",
        match_fn(create_empty_df(spark, positions.schema)).schema,
    )

    def write_matches(batch_df: DataFrame, batch: Batch) -> None:
        with deduplicator.first_arrivals(batch_df, batch) as new_pings:
            matches.write(match_fn(new_pings), batch)

    return Stage("match", positions, write_matches), matches
