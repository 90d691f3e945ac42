"""Spatial queries on campaign zones and client locations."""

from pyspark.sql import DataFrame, SparkSession

from nearcast.plans import places
from nearcast.plans.pings import drop_anonymous
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset

_POINT_DISTANCE_EXPR = sql.distance(
    "a.point_lat", "a.point_lon", "b.point_lat", "b.point_lon"
)


def campaign_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of competing campaigns whose one-kilometre zones and active periods both overlap."""
    return places.find_zone_overlaps(ExportDataset(spark, data_dir).campaigns())


CAMPAIGN_ZONE_OVERLAPS_SQL = f"""
WITH {sql.PLACED_CAMPAIGNS_CTE}
SELECT a.id AS campaign_a, b.id AS campaign_b, {_POINT_DISTANCE_EXPR} AS distance,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM placed a JOIN placed b ON a.id < b.id
WHERE distance <= 2000 AND overlap_start < overlap_end AND a.start_time < a.end_time AND b.start_time < b.end_time
"""


def campaign_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into trading areas: connected components formed by linking points within one kilometre."""
    return places.cluster_trading_areas(ExportDataset(spark, data_dir).campaigns())


CAMPAIGN_ZONE_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.PLACED_CAMPAIGNS_CTE},
links AS MATERIALIZED (SELECT a.id AS here, b.id AS there FROM placed a JOIN placed b ON {_POINT_DISTANCE_EXPR} <= 1000),
connected(id, other) AS (SELECT id, id FROM placed UNION SELECT id, there FROM connected JOIN links ON other = here)
SELECT id AS adv_campaign_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY id
"""


def coverage_gap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count location fixes and clients per grid cell, both in total and outside all active campaign zones."""
    dataset = ExportDataset(spark, data_dir)
    return places.find_coverage_gaps(dataset.fixes(), dataset.campaigns())


COVERAGE_GAP_MAP_SQL = f"""
WITH {sql.fixes()}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
covered AS (
    SELECT DISTINCT client_id, ping_time, 1 AS hit FROM near WHERE start_time < ping_time AND ping_time < end_time)
SELECT floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
       count(*) AS fixes, count(DISTINCT client_id) AS clients, count(*) FILTER (hit IS NULL) AS uncovered_fixes,
       count(DISTINCT client_id) FILTER (hit IS NULL) AS uncovered_clients
FROM fixes LEFT JOIN covered USING (client_id, ping_time) GROUP BY 1, 2
"""


def ping_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells with many distinct clients, as candidates for new campaign locations."""
    return places.find_hotspots(drop_anonymous(ExportDataset(spark, data_dir).fixes()))


PING_HOTSPOTS_SQL = f"""
WITH RECURSIVE {sql.fixes(sql.IS_IDENTIFIED_CLIENT)},
dense AS MATERIALIZED (
    SELECT floor(lat * 500)::INTEGER AS y, (floor(lon * 500)::INTEGER + 90000) % 180000 - 90000 AS x,
           count(DISTINCT client_id) AS clients
    FROM fixes GROUP BY 1, 2 HAVING clients >= 5),
links AS MATERIALIZED (
    SELECT [a.y, a.x] AS here, [b.y, b.x] AS there
    FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 179999)),
connected(y, x, clients, other) AS (
    SELECT y, x, clients, [y, x] FROM dense UNION SELECT y, x, clients, there FROM connected JOIN links ON other = here)
SELECT y AS cell_y, x AS cell_x, clients, min(other)[1] AS hotspot_y, min(other)[2] AS hotspot_x,
       count(*) AS hotspot_cells
FROM connected GROUP BY y, x, clients
"""
