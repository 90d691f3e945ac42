"""Queries on client movement: travel, visits, stay points, sessions and geofence transitions."""

from pyspark.sql import DataFrame, SparkSession

from nearcast.plans import movement
from nearcast.plans.pings import drop_anonymous
from nearcast.queries import definitions as sql
from nearcast.queries.export import ExportDataset, RunOutputs, run_replay
from nearcast.sources.replay import ReplaySource
from nearcast.streaming import presence

_TRACKS_CTE = f"""
tracks AS MATERIALIZED (
    SELECT *, row_number() OVER w AS step, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
           {sql.seconds("ping_time")} - {sql.seconds("lag(ping_time) OVER w")} AS silence,
           lead(ping_time) OVER w AS next_time
    FROM fixes WINDOW w AS (PARTITION BY client_id ORDER BY ping_time))"""


def client_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance per client and count impossible jumps, which indicate faulty, spoofed or shared devices."""
    return movement.compute_daily_travel(ExportDataset(spark, data_dir).fixes())


CLIENT_DAILY_TRAVEL_SQL = f"""
WITH {sql.fixes()}, {_TRACKS_CTE}
SELECT client_id, {sql.utc_date("ping_time")} AS ping_date, count(*) AS fixes,
       count(*) FILTER (leg > 70 * silence) AS jumps,
       coalesce(sum(leg) FILTER (leg <= 70 * silence), 0)::BIGINT AS metres
FROM (SELECT *, {sql.distance("from_lat", "from_lon", "lat", "lon")} AS leg FROM tracks) GROUP BY 1, 2
"""


def trip_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix of trips between grid cells, showing where an area's visitors come from."""
    return movement.compute_trip_flows(
        drop_anonymous(ExportDataset(spark, data_dir).fixes())
    )


TRIP_FLOW_MATRIX_SQL = f"""
WITH {sql.fixes(sql.IS_IDENTIFIED_CLIENT)}, {_TRACKS_CTE},
numbered AS (
    SELECT *, floor(lat * 100)::INTEGER AS y, floor(lon * 100)::INTEGER AS x,
           count(*) FILTER (silence > 600) OVER (PARTITION BY client_id ORDER BY step) AS trip
    FROM tracks),
journeys AS (
    SELECT arg_min(y, step) AS from_y, arg_min(x, step) AS from_x, arg_max(y, step) AS to_y, arg_max(x, step) AS to_x,
           client_id, epoch(max(ping_time)) - epoch(min(ping_time)) AS duration
    FROM numbered GROUP BY client_id, trip)
SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT client_id) AS clients,
       median(duration) AS median_seconds
FROM journeys WHERE (from_y, from_x) <> (to_y, to_x) GROUP BY ALL
"""


def campaign_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client visits to campaign zones, with dwell time and minimum distance."""
    dataset = ExportDataset(spark, data_dir)
    return movement.detect_visits(dataset.fixes(), dataset.campaigns())


CAMPAIGN_VISITS_SQL = f"""
WITH {sql.fixes()}, {_TRACKS_CTE}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("tracks")},
flagged AS (
    SELECT *, coalesce(step - lag(step) OVER w > 1 OR silence > 600, true) AS opens
    FROM near WINDOW w AS (PARTITION BY client_id, adv_campaign_id ORDER BY step))
SELECT client_id, adv_campaign_id, min(ping_time) AS entered_at, max(ping_time) AS last_seen_at,
       {sql.seconds("max(ping_time)")} - {sql.seconds("min(ping_time)")} AS dwell_seconds,
       count(*) AS fixes, min(distance) AS min_distance
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY client_id, adv_campaign_id ORDER BY step) AS visit FROM flagged)
GROUP BY client_id, adv_campaign_id, visit
"""


def client_stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points: locations where a client remained for at least ten minutes."""
    return movement.detect_stay_points(ExportDataset(spark, data_dir).fixes())


CLIENT_STAY_POINTS_SQL = f"""
WITH RECURSIVE {sql.fixes()}, {_TRACKS_CTE},
runs(client_id, step, ping_time, anchor) AS (
    SELECT client_id, step, ping_time, struct_pack(ping_time, lat, lon) FROM tracks WHERE step = 1 OR silence > 1800
    UNION ALL
    SELECT t.client_id, t.step, t.ping_time,
           CASE WHEN {sql.distance("anchor.lat", "anchor.lon", "t.lat", "t.lon")} <= 100 THEN anchor
                ELSE struct_pack(t.ping_time, t.lat, t.lon) END
    FROM runs JOIN tracks t ON t.client_id = runs.client_id AND t.step = runs.step + 1 AND t.silence <= 1800)
SELECT client_id, anchor.ping_time AS arrived_at, max(ping_time) AS left_at, anchor.lat, anchor.lon, count(*) AS fixes
FROM runs GROUP BY client_id, anchor HAVING epoch(left_at) - epoch(arrived_at) >= 600
"""


def client_sessions_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Sessionize each client's on-time pings with a ten-minute inactivity gap."""
    source = ReplaySource(
        ExportDataset(spark, data_dir).ping_topic.read(spark), num_batches
    )
    outputs = RunOutputs(spark, "sessions")
    sessions = outputs.table("sessions")
    run_replay(presence.sessionize(spark, source, sessions, outputs.checkpoint), source)
    return sessions.read(spark)


CLIENT_SESSIONS_STREAM_SQL = f"""
WITH {sql.fixes(sql.IS_TIMELY)}, {_TRACKS_CTE}
SELECT client_id, min(ping_time) AS started_at, max(ping_time) AS ended_at, count(*) AS fixes
FROM (SELECT *, count(*) FILTER (silence > 600) OVER (PARTITION BY client_id ORDER BY step) AS run FROM tracks)
GROUP BY client_id, run
"""


def geofence_transitions_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Emit an event whenever a client enters or exits a campaign's one-kilometre geofence."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "geofences")
    source = ReplaySource(dataset.ping_topic.read(spark), num_batches)
    transitions = outputs.table("transitions")
    run_replay(
        presence.watch_geofences(
            spark, source, dataset.campaign_table, transitions, outputs.checkpoint
        ),
        source,
    )
    return transitions.read(spark)


GEOFENCE_TRANSITIONS_STREAM_SQL = f"""
WITH {sql.fixes(sql.IS_TIMELY)}, {_TRACKS_CTE}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("tracks")}
SELECT client_id, adv_campaign_id, ping_time, 'enter' AS transition FROM near
QUALIFY lag(step) OVER (PARTITION BY client_id, adv_campaign_id ORDER BY step) IS DISTINCT FROM step - 1
UNION ALL
SELECT client_id, adv_campaign_id, next_time, 'exit' FROM near
QUALIFY lead(step) OVER (PARTITION BY client_id, adv_campaign_id ORDER BY step) IS DISTINCT FROM step + 1
    AND next_time IS NOT NULL
"""


def proximity_cooldown_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Send recurring ads to nearby clients, with a ten-minute cooldown per client and campaign."""
    dataset = ExportDataset(spark, data_dir)
    outputs = RunOutputs(spark, "alerts")
    source = ReplaySource(dataset.ping_topic.read(spark), num_batches)
    alerts = outputs.table("alerts")
    run_replay(
        presence.alert_with_cooldown(
            spark, source, dataset.campaign_table, alerts, outputs.checkpoint
        ),
        source,
    )
    return alerts.read(spark)


PROXIMITY_COOLDOWN_STREAM_SQL = f"""
WITH RECURSIVE {sql.fixes(sql.IS_TIMELY)}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("fixes")},
alerts(client_id, adv_campaign_id, alerted_at, distance) AS (
    SELECT client_id, adv_campaign_id, min(ping_time), arg_min(distance, ping_time) FROM near GROUP BY 1, 2
    UNION ALL
    SELECT client_id, adv_campaign_id, min(ping_time), arg_min(near.distance, ping_time)
    FROM alerts JOIN near USING (client_id, adv_campaign_id)
    WHERE epoch(ping_time) - epoch(alerted_at) >= 600 GROUP BY 1, 2)
SELECT * FROM alerts
"""
