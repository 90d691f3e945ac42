"""Audience reach and overlap queries."""

from pyspark.sql import DataFrame, SparkSession

from nearcast import batch
from nearcast.plans import footfall, reach
from nearcast.plans.pings import drop_anonymous
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs, run_replay
from nearcast.sources.replay import ReplaySource
from nearcast.streaming import presence

_REACHED_CLIENTS_CTE = f"""{sql.fixes(sql.IS_IDENTIFIED_CLIENT)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
reached AS MATERIALIZED (SELECT DISTINCT adv_campaign_id, client_id FROM near)"""


def campaign_reach_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients each campaign would reach within 250, 500, 1000 and 2000 metres."""
    dataset = ExportDataset(spark, data_dir)
    return reach.compute_reach_by_radius(dataset.fixes(), dataset.campaigns())


CAMPAIGN_REACH_BY_RADIUS_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes", 2000)},
rings AS (SELECT id, unnest([250, 500, 1000, 2000]) AS radius_m FROM marketing_companies)
SELECT rings.id AS adv_campaign_id, radius_m, count(client_id) AS fixes, count(DISTINCT client_id) AS clients
FROM rings LEFT JOIN near ON near.id = rings.id AND distance <= radius_m GROUP BY ALL
"""


def campaign_footfall_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client counts near each campaign in the three days before and after its start."""
    dataset = ExportDataset(spark, data_dir)
    return footfall.footfall_lift(drop_anonymous(dataset.fixes()), dataset.campaigns())


CAMPAIGN_FOOTFALL_LIFT_SQL = f"""
WITH {sql.fixes(sql.IS_IDENTIFIED_CLIENT)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
seen AS (
    SELECT adv_campaign_id, client_id,
           bool_or(ping_time >= start_time - INTERVAL 72 HOURS AND ping_time < start_time) AS earlier,
           bool_or(ping_time >= start_time AND ping_time < start_time + INTERVAL 72 HOURS) AS later
    FROM near GROUP BY ALL)
SELECT adv_campaign_id, count(*) FILTER (earlier) AS clients_before, count(*) FILTER (later) AS clients_after,
       count(*) FILTER (later AND NOT earlier) AS new_clients, clients_after / nullif(clients_before, 0) AS lift
FROM placed LEFT JOIN seen USING (adv_campaign_id) WHERE start_time IS NOT NULL GROUP BY adv_campaign_id
"""


def campaign_walk_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count walk-ins: client-days that began farther out in a campaign's zone and came within 100 metres."""
    dataset = ExportDataset(spark, data_dir)
    return footfall.walk_ins(drop_anonymous(dataset.fixes()), dataset.campaigns())


CAMPAIGN_WALK_INS_SQL = f"""
WITH {sql.fixes(sql.IS_IDENTIFIED_CLIENT)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
approached AS (
    SELECT adv_campaign_id, epoch(min(ping_time) FILTER (distance <= 100)) - epoch(min(ping_time)) AS took
    FROM near GROUP BY adv_campaign_id, client_id, {sql.utc_date("ping_time")}
    HAVING arg_min(distance, ping_time) > 100)
SELECT adv_campaign_id, count(*) AS approaches, count(took) AS walk_ins, walk_ins / approaches AS walk_in_rate,
       avg(took) AS mean_seconds_to_door
FROM approached GROUP BY 1
"""


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign pairs whose audiences share at least five clients."""
    dataset = ExportDataset(spark, data_dir)
    return reach.compute_audience_overlap(
        drop_anonymous(dataset.fixes()), dataset.campaigns()
    )


CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""
WITH {_REACHED_CLIENTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY adv_campaign_id) AS size FROM reached)
SELECT a.adv_campaign_id AS campaign_a, b.adv_campaign_id AS campaign_b, count(*) AS shared_clients,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.client_id = b.client_id AND a.adv_campaign_id < b.adv_campaign_id
GROUP BY 1, 2, a.size, b.size HAVING count(*) >= 5
"""


def campaign_selection_max_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten campaign locations to maximize combined reach."""
    dataset = ExportDataset(spark, data_dir)
    return reach.select_max_reach_campaigns(
        drop_anonymous(dataset.fixes()), dataset.campaigns()
    )


CAMPAIGN_SELECTION_MAX_REACH_SQL = f"""
WITH RECURSIVE {_REACHED_CLIENTS_CTE},
picks(pick, adv_campaign_id, new_clients, covered) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, []::TEXT[]
    UNION ALL (
        SELECT pick + 1, reached.adv_campaign_id, count(*), any_value(covered) || list(client_id)
        FROM picks JOIN reached ON NOT list_contains(covered, client_id) WHERE pick < 10
        GROUP BY pick, reached.adv_campaign_id ORDER BY count(*) DESC, reached.adv_campaign_id LIMIT 1))
SELECT pick, adv_campaign_id, new_clients, len(covered) AS total_clients FROM picks WHERE pick > 0
"""


def campaign_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per campaign and day, then estimate weekly distinct clients from the sketches alone."""
    dataset = ExportDataset(spark, data_dir)
    sketch_table = RunOutputs(spark, "reach").table("daily_sketches")
    batch.sketch_reach(spark, dataset.ping_topic, dataset.campaign_table, sketch_table)
    return reach.estimate_weekly_reach(sketch_table.read(spark))


def campaign_traffic_windows_stream(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Aggregate streaming traffic around each campaign location in ten-minute tumbling windows."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "traffic")
    topic = ReplaySource(dataset.ping_topic.read(spark), instalments)
    window_table = outputs.table("windows")
    run_replay(
        presence.count_traffic(
            spark, topic, dataset.campaign_table, window_table, outputs.checkpoint
        ),
        topic,
    )
    return window_table.read(spark)


CAMPAIGN_TRAFFIC_WINDOWS_STREAM_SQL = f"""
WITH {sql.fixes(sql.IS_TIMELY)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")}
SELECT adv_campaign_id, to_timestamp(floor(epoch(ping_time) / 600) * 600) AS window_start, count(*) AS fixes,
       count(DISTINCT client_id) AS clients, min(distance) AS min_distance
FROM near GROUP BY ALL
"""


def similar_restaurants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant pairs with a subscriber Jaccard similarity of at least 0.5, with no false negatives."""
    return reach.find_similar_restaurants(ExportDataset(spark, data_dir).subscribers())


SIMILAR_RESTAURANTS_APPROX_SQL = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS size
    FROM (SELECT DISTINCT * FROM subscribers_restaurants WHERE client_id IS NOT NULL AND restaurant_id IS NOT NULL)
    QUALIFY size >= 5)
SELECT a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b, count(*) AS shared_clients,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.client_id = b.client_id AND a.restaurant_id < b.restaurant_id
GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.5
"""
