"""Proximity advertising queries that match clients to nearby campaigns."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.functions.times import DAY
from nearcast.operators.radius_join import join_within_radius
from nearcast.plans import proximity
from nearcast.plans.pings import latest_positions
from nearcast.queries import definitions as sql
from nearcast.queries.export import EXPORTED_AT, ExportDataset, RunOutputs, run_replay
from nearcast.schemas import PLACED_CAMPAIGN_SCHEMA, RECORD_ID_COLUMNS
from nearcast.sources.replay import ReplaySource
from nearcast.streaming.advertising import (
    advertise,
    advertise_on_return,
    log_advertisements,
)

_CAMPAIGN_COLUMNS = ", ".join(
    f"{name} AS adv_campaign_{name}" for name in PLACED_CAMPAIGN_SCHEMA.names
)


def geo_radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping to every campaign location within one kilometre, at any latitude and longitude."""
    dataset = ExportDataset(spark, data_dir)
    pairs = join_within_radius(
        dataset.pings(),
        proximity.get_campaign_locations(dataset.campaigns()),
        proximity.ZONE_RADIUS_M,
    )
    return pairs.select(
        *RECORD_ID_COLUMNS, "adv_campaign_id", "client_id", "ping_time", "distance"
    )


GEO_RADIUS_JOIN_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("pings")}
SELECT msg_partition, msg_offset, adv_campaign_id, client_id, ping_time, distance FROM near
"""


def proximity_ads_stream(
    spark: SparkSession, data_dir: str, now: int | None = EXPORTED_AT
) -> DataFrame:
    """Stream the available pings, join them to nearby campaigns and emit one ad per client id prefix and campaign."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "ads")
    ads = outputs.table("ads")
    advertise(
        spark,
        dataset.ping_topic,
        dataset.campaign_table,
        ads,
        outputs.checkpoint,
        now=now,
    ).drain()
    return ads.read(spark)


PROXIMITY_ADS_STREAM_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.PLACED_CAMPAIGNS_CTE},
kept AS (
    SELECT client_id, lat, lon FROM pings
    QUALIFY row_number() OVER (PARTITION BY client_id, ping_time ORDER BY {sql.ARRIVAL_ORDER_ASC}) = 1),
{sql.near("kept")}
SELECT left(client_id, 6) AS client_id, min(distance) AS distance, {_CAMPAIGN_COLUMNS},
       to_timestamp({EXPORTED_AT}) AS created_at
FROM near GROUP BY ALL
"""


def proximity_ads_expiring_stream(
    spark: SparkSession,
    data_dir: str,
    now: int | None = EXPORTED_AT,
    instalments: int = 2,
) -> DataFrame:
    """Serve ads by full client id with bounded state; a client-campaign pair is eligible again after a day with no match."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "expiring-ads")
    source = ReplaySource(dataset.ping_topic.read(spark), instalments)
    ads = outputs.table("ads")
    job = advertise_on_return(
        spark,
        source,
        dataset.campaign_table,
        ads,
        outputs.checkpoint,
        DAY,
        prefix_length=None,
        now=now,
    )
    run_replay(job, source)
    return ads.read(spark)


PROXIMITY_ADS_EXPIRING_STREAM_SQL = f"""
WITH {sql.fixes(sql.IS_TIMELY)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")}
SELECT client_id, distance, {_CAMPAIGN_COLUMNS}, ping_time AS matched_at, to_timestamp({EXPORTED_AT}) AS created_at
FROM near WINDOW pair AS (PARTITION BY client_id, adv_campaign_id ORDER BY ping_time)
QUALIFY coalesce(epoch(ping_time) - epoch(lag(ping_time) OVER pair) >= 86400, true)
"""


def ad_delivery_log_stream(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Write ads to a delivery log and the console, and return each campaign's daily deliveries from the log."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "delivery-log")
    source = ReplaySource(dataset.ping_topic.read(spark), instalments)
    delivery_log = outputs.table("log")
    run_replay(
        log_advertisements(
            spark, source, dataset.campaign_table, delivery_log, outputs.checkpoint
        ),
        source,
    )
    return proximity.summarize_daily_deliveries(delivery_log.read(spark))


AD_DELIVERY_LOG_STREAM_SQL = f"""
WITH {sql.fixes(sql.IS_TIMELY)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
served AS (
    FROM near QUALIFY row_number() OVER (PARTITION BY left(client_id, 6), adv_campaign_id ORDER BY {sql.ARRIVAL_ORDER_ASC}) = 1)
SELECT adv_campaign_id, {sql.utc_date("msg_timestamp")} AS served_date, count(*) AS ads, avg(distance) AS mean_distance,
       (sum(ads) OVER (PARTITION BY adv_campaign_id ORDER BY served_date))::BIGINT AS total_ads
FROM served GROUP BY 1, 2
"""


def proximity_ads_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first match per client and campaign over all history, using full ids and including late pings."""
    dataset = ExportDataset(spark, data_dir)
    matches = RunOutputs(spark, "backfill").versioned_table("matches")
    batch.backfill_matches(spark, dataset.ping_topic, dataset.campaign_table, matches)
    return matches.read(spark)


PROXIMITY_ADS_BACKFILL_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")}
SELECT client_id, adv_campaign_id, min(ping_time) AS matched_at, arg_min(distance, ping_time) AS distance,
       count(*) AS fixes
FROM near GROUP BY ALL
"""


def proximity_ads_running_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each location fix to the nearest campaign within one kilometre that is active at its event time."""
    dataset = ExportDataset(spark, data_dir)
    return proximity.best_running_campaign(dataset.fixes(), dataset.campaigns())


PROXIMITY_ADS_RUNNING_CAMPAIGNS_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")}
SELECT client_id, ping_time, adv_campaign_id, distance, count(*) OVER (PARTITION BY client_id, ping_time) AS eligible
FROM near WHERE start_time < ping_time AND ping_time < end_time
QUALIFY row_number() OVER (PARTITION BY client_id, ping_time ORDER BY distance, adv_campaign_id) = 1
"""


def nearest_campaigns(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Return the three active campaigns nearest to each client's latest position, with no distance limit."""
    dataset = ExportDataset(spark, data_dir)
    return proximity.find_nearest_running_campaigns(
        latest_positions(dataset.pings()), dataset.campaigns(), now
    )


NEAREST_CAMPAIGNS_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE},
latest AS (SELECT * FROM fixes QUALIFY ping_time = max(ping_time) OVER (PARTITION BY client_id)),
measured AS (
    SELECT client_id, adv_campaign_id, {sql.distance("lat", "lon", "point_lat", "point_lon")} AS distance
    FROM latest JOIN placed ON start_time < to_timestamp({EXPORTED_AT}) AND to_timestamp({EXPORTED_AT}) < end_time)
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY distance, adv_campaign_id))::INTEGER AS choice,
       adv_campaign_id, distance
FROM measured QUALIFY choice <= 3
"""


def client_prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions among client ids truncated to six characters, and count the ads lost as a result."""
    dataset = ExportDataset(spark, data_dir)
    return proximity.find_prefix_collisions(dataset.fixes(), dataset.campaigns())


CLIENT_PREFIX_COLLISIONS_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")}
SELECT left(client_id, 6) AS client_prefix, count(DISTINCT client_id) AS clients, count(adv_campaign_id) AS matches,
       count(adv_campaign_id) - count(DISTINCT adv_campaign_id) AS lost_matches
FROM (SELECT DISTINCT client_id FROM fixes)
LEFT JOIN (SELECT DISTINCT client_id, adv_campaign_id FROM near) USING (client_id)
GROUP BY 1 HAVING clients > 1
"""
