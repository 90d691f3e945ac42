"""Movement analysis over each client's time-ordered fixes: travel, trips, visits, stay points and zone transitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.geo import (
    CLIENT,
    SITE,
    Position,
    to_cartesian,
    cell_index,
    chord_m,
    distance_m,
    is_within,
)
from nearcast.functions.times import DAY, epoch_day, second_of_day, seconds_between
from nearcast.operators.radius_join import join_within_radius
from nearcast.operators.timelines import (
    sessionize_for_scan,
    session_partition_key,
    throttle_per_key,
    with_previous,
)
from nearcast.plans.proximity import (
    ZONE_RADIUS_M,
    join_nearby_sites,
    expand_sites_to_campaigns,
    get_campaign_locations,
)
from nearcast.scratch import materialize

# 70 m/s is about 250 km/h.
FASTEST_PLAUSIBLE_M_PER_S = 70

PRESENCE_KEY = ["client_id", "adv_campaign_id"]
_PREVIOUS = Position("previous.lat", "previous.lon")
_NEXT = Position("next.lat", "next.lon")
_PARTS_PER_TASK = 500_000


def _build_legs(fixes: DataFrame) -> DataFrame:
    """Add the client's `previous` fix, the elapsed `seconds` and the `day` to each fix."""
    legs = with_previous(fixes, "client_id", "ping_time", CLIENT)
    return legs.withColumn(
        "seconds", seconds_between("previous.ping_time", "ping_time")
    )


def compute_daily_travel(
    fixes: DataFrame, max_speed: int = FASTEST_PLAUSIBLE_M_PER_S
) -> DataFrame:
    """Sum `metres` travelled per client and UTC date. Legs faster than `max_speed` are excluded and counted as `jumps`."""
    is_jump = F.col("metres") > max_speed * F.col("seconds")
    return (
        _build_legs(fixes)
        .withColumn("metres", distance_m(_PREVIOUS, CLIENT))
        .groupBy("client_id", "day")
        .agg(
            F.count("*").alias("fixes"),
            F.count_if(is_jump).alias("jumps"),
            F.sum(F.when(~is_jump, F.col("metres")).otherwise(0)).alias("metres"),
        )
        .select(
            "client_id",
            F.date_from_unix_date("day").alias("ping_date"),
            "fixes",
            "jumps",
            "metres",
        )
    )


def compute_trip_flows(fixes: DataFrame, max_gap: int = 600) -> DataFrame:
    """Compute trip count, distinct clients and median duration per origin-destination pair of different grid cells.

    A trip is a session of a client's fixes with no gap over `max_gap` seconds. Fixes are sessionized
    per day, and only segments near midnight are merged across days.
    """

    def merge_segments(segments: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy("client_id", "lane").orderBy("first.ping_time")
        is_trip_start = (
            seconds_between(F.lag("last.ping_time").over(window), "first.ping_time")
            > max_gap
        )
        return (
            segments.withColumn("lane", partition_key)
            .withColumn("opens", is_trip_start)
            .withColumn("trip", F.count_if("opens").over(window))
            .groupBy("client_id", "lane", "trip")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    endpoint = F.struct(
        "ping_time", cell_index("lat").alias("y"), cell_index("lon").alias("x")
    )
    day = epoch_day("first.ping_time")
    daily_segments = merge_segments(
        fixes.select("client_id", endpoint.alias("first"), endpoint.alias("last")), day
    )
    trips = merge_segments(
        daily_segments,
        session_partition_key(day, "first.ping_time", "last.ping_time", max_gap),
    )
    flow_cols = {
        "from_y": "first.y",
        "from_x": "first.x",
        "to_y": "last.y",
        "to_x": "last.x",
    }
    return (
        trips.where("first.y != last.y OR first.x != last.x")
        .groupBy(*[F.col(source).alias(name) for name, source in flow_cols.items()])
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("client_id").alias("clients"),
            # Spark keeps a count per distinct duration, so memory use for a hot key does not grow with its trip count.
            F.median(seconds_between("first.ping_time", "last.ping_time")).alias(
                "median_seconds"
            ),
        )
    )


def detect_visits(
    fixes: DataFrame,
    campaigns: DataFrame,
    max_gap: int = 600,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Sessionize fixes into zone visits. A fix outside the zone, or a gap over `max_gap` seconds, ends the visit.

    A fix can match many zones, so the join output is pre-aggregated into partial visits without a Spark
    sort or shuffle. Complete visits need no further merging. The rest are merged per day, and only those
    near midnight across days, with the partition count scaled to the number of partial visits.
    """
    visit_keys = ["client_id", "site_id"]

    def merge_partial_visits(
        partial_visits: DataFrame, partition_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*visit_keys, partition_col).orderBy("first")
        return (
            partial_visits.withColumn("entered_at", F.max("entered_at").over(window))
            .groupBy(*visit_keys, partition_col, "entered_at")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("fixes").alias("fixes"),
                F.min("distance").alias("distance"),
            )
        )

    def select_output(visits: DataFrame) -> DataFrame:
        return visits.select(
            *visit_keys,
            "entered_at",
            F.col("last").alias("last_seen_at"),
            seconds_between("entered_at", "last").alias("dwell_seconds"),
            "fixes",
            F.col("distance").alias("min_distance"),
        )

    partial_visits = materialize(
        _build_partial_visits(fixes, campaigns, max_gap, metres)
    )
    is_complete = F.col("entered_at").isNotNull() & F.col("closes")
    incomplete = partial_visits.where(~is_complete)
    num_partitions = max(
        int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1 + incomplete.count() // _PARTS_PER_TASK,
    )
    daily_visits = merge_partial_visits(
        incomplete.repartition(num_partitions, "client_id", "day"), "day"
    )
    keyed_visits = daily_visits.withColumn(
        "lane", session_partition_key(F.col("day"), "first", "last", max_gap)
    )
    merged = merge_partial_visits(
        keyed_visits.repartition(num_partitions, *visit_keys, "lane"), "lane"
    )
    return expand_sites_to_campaigns(
        select_output(partial_visits.where(is_complete)).union(select_output(merged)),
        campaigns,
    )


def _build_partial_visits(
    fixes: DataFrame, campaigns: DataFrame, max_gap: int, metres: int
) -> DataFrame:
    """Aggregate consecutive in-zone fixes per client, site and day into partial visits within each Arrow batch.

    `entered_at` is set if a partial visit starts the visit, and `closes` is true if it is known to end it.
    """
    keys = ["client_id", "site_id", "day"]

    def aggregate_batches(batches):
        for batch in filter(len, batches):
            client_codes = batch["client_id"].dictionary_encode().indices
            columns = [
                batch["second"],
                batch["day"],
                batch["site_id"],
                client_codes,
                batch["follows"],
                batch["distance"],
            ]
            columns = [column.to_numpy() for column in columns]
            order = np.lexsort(columns[:4])
            second, day, site, client, previous_second, distance = (
                column[order] for column in columns
            )
            is_boundary = np.diff([day, site, client]).any(axis=0) | (
                previous_second[1:] != second[:-1]
            )
            first_idx = np.flatnonzero(np.append(True, is_boundary))
            last_idx = np.append(first_idx[1:], len(order)) - 1
            yield pa.record_batch(
                {
                    **{key: batch[key].take(order[first_idx]) for key in keys},
                    "first": second[first_idx],
                    "last": second[last_idx],
                    "fixes": last_idx - first_idx + 1,
                    "distance": np.minimum.reduceat(distance, first_idx),
                    "opens": previous_second[first_idx] == second[first_idx],
                    "closes": batch["closes"].take(order[last_idx]),
                }
            )

    next_fix = F.lead(F.struct("seconds", *CLIENT)).over(
        Window.partitionBy("client_id", "day").orderBy("ping_time")
    )
    previous_in_visit = (F.col("seconds") <= max_gap) & is_within(
        _PREVIOUS, SITE, metres
    )
    next_in_visit = (F.col("next.seconds") <= max_gap) & is_within(_NEXT, SITE, metres)
    matches = join_nearby_sites(
        _build_legs(fixes).withColumn("next", next_fix), campaigns, metres
    ).select(
        *keys,
        "distance",
        F.unix_seconds("ping_time").alias("second"),
        # A visit's first fix uses its own time for `follows`. A day's last fix may have its next fix after midnight.
        F.unix_seconds(
            F.when(previous_in_visit, F.col("previous.ping_time")).otherwise(
                F.col("ping_time")
            )
        ).alias("follows"),
        F.coalesce(~next_in_visit, second_of_day("ping_time") < DAY - max_gap).alias(
            "closes"
        ),
    )
    aggregate_schema = "first bigint, last bigint, fixes bigint, distance int, opens boolean, closes boolean"
    return (
        matches.mapInArrow(
            aggregate_batches,
            f"{matches.select(*keys).schema.toDDL()}, {aggregate_schema}",
        )
        .withColumns({name: F.timestamp_seconds(name) for name in ("first", "last")})
        .withColumn("entered_at", F.when(F.col("opens"), F.col("first")))
        .drop("opens")
    )


def detect_stay_points(
    fixes: DataFrame, metres: int = 100, min_seconds: int = 600, max_gap: int = 1800
) -> DataFrame:
    """Find where a client stayed within `metres` of an anchor fix for at least `min_seconds`.

    The first fix outside the radius, or after a gap over `max_gap` seconds, becomes the next anchor, so
    anchors must be found sequentially. However, a step of over twice the radius leaves any anchor's
    radius. Such steps and gaps split a trajectory into segments that are scanned independently.
    """
    chord_threshold = chord_m(metres + 1)

    def assign_anchors(batches):
        # Carry the current anchor across Arrow batches by prepending it as the first row of a segment.
        carried_position = np.zeros((3, 1))
        carried_second = np.zeros(1, np.int64)
        for batch in batches:
            positions = np.hstack(
                [carried_position, [axis.to_numpy() for axis in batch["xyz"].flatten()]]
            )
            seconds = np.concatenate([carried_second, batch["second"].to_numpy()])
            is_anchor = np.concatenate(
                [[True], batch["restart"].to_numpy(zero_copy_only=False)]
            )
            anchor_idx = cursor = np.flatnonzero(is_anchor)
            last_idx = np.append(anchor_idx[1:], len(seconds)) - 1
            # Vectorized scan: advance every segment by a chunk of rows, stopping at the first one outside the radius.
            while len(anchor_idx):
                lookahead = np.minimum(
                    cursor[:, None] + np.arange(1, 9 + 256 // len(anchor_idx)),
                    last_idx[:, None],
                )
                is_outside = (
                    np.linalg.norm(
                        positions[:, lookahead] - positions[:, anchor_idx, None], axis=0
                    )
                    >= chord_threshold
                )
                has_exited = is_outside.any(axis=1)
                cursor = lookahead[
                    np.arange(len(anchor_idx)),
                    np.where(has_exited, is_outside.argmax(axis=1), -1),
                ]
                anchor_idx = np.where(has_exited, cursor, anchor_idx)
                is_anchor[anchor_idx] = True
                anchor_idx, cursor, last_idx = np.array([anchor_idx, cursor, last_idx])[
                    :, cursor < last_idx
                ]
            row_anchor_idx = np.flatnonzero(is_anchor)[np.cumsum(is_anchor) - 1]
            carried_position = positions[:, row_anchor_idx[-1:]]
            carried_second = seconds[row_anchor_idx[-1:]]
            yield batch.drop_columns(["xyz", "restart"]).append_column(
                "anchored_at", pa.array(seconds[row_anchor_idx[1:]])
            )

    exceeds_diameter = ~is_within(_PREVIOUS, CLIENT, 2 * (metres + 1))
    anchored_fixes = (
        sessionize_for_scan(
            fixes,
            ["client_id"],
            "ping_time",
            max_gap,
            also_breaks=exceeds_diameter,
            min_seconds=min_seconds,
        )
        .select(
            "client_id", F.unix_seconds("ping_time").alias("second"), *CLIENT, "restart"
        )
        .withColumn("xyz", to_cartesian(CLIENT))
        .mapInArrow(
            assign_anchors,
            "client_id string, second bigint, lat double, lon double, anchored_at bigint",
        )
    )
    return (
        anchored_fixes.groupBy(
            "client_id", F.timestamp_seconds("anchored_at").alias("arrived_at")
        )
        .agg(
            F.timestamp_seconds(F.max("second")).alias("left_at"),
            *[
                F.min_by(coordinate, "second").alias(coordinate)
                for coordinate in CLIENT
            ],
            F.count("*").alias("fixes"),
        )
        .where(seconds_between("arrived_at", "left_at") >= min_seconds)
    )


def build_throttled_alerts(
    fixes: DataFrame,
    campaigns: DataFrame,
    previous_alerts: DataFrame,
    cooldown: int,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Build alerts for fixes inside a zone, at least `cooldown` seconds apart per client and campaign.

    `previous_alerts` holds at most one alert per pair from before these fixes. Those rows are returned with a null distance.
    """
    matches = join_within_radius(
        fixes, get_campaign_locations(campaigns), metres
    ).withColumnRenamed("ping_time", "alerted_at")
    timeline = matches.select(*PRESENCE_KEY, "alerted_at", "distance").unionByName(
        previous_alerts, allowMissingColumns=True
    )
    return throttle_per_key(timeline, PRESENCE_KEY, "alerted_at", cooldown)


def get_first_fixes(fixes: DataFrame) -> DataFrame:
    """Return each client's earliest fix."""
    return fixes.groupBy("client_id").agg(
        *[F.min_by(name, "ping_time").alias(name) for name in ("ping_time", *CLIENT)]
    )


def detect_zone_transitions(
    fixes: DataFrame, campaigns: DataFrame, metres: int = ZONE_RADIUS_M
) -> DataFrame:
    """Emit an 'enter' or 'exit' event when a client crosses a zone boundary between consecutive fixes.

    Each leg is evaluated from its two endpoints alone, so the many rows that stay inside a zone are never shuffled.
    """
    candidates = (
        _build_legs(fixes)
        .where("lat != previous.lat OR lon != previous.lon")
        .selectExpr(
            "client_id",
            "ping_time",
            """stack(2, 'enter', lat, lon, previous.lat, previous.lon,
                        'exit',  previous.lat, previous.lon, lat, lon) AS (transition, lat, lon, far_lat, far_lon)""",
        )
    )
    return (
        join_within_radius(candidates, get_campaign_locations(campaigns), metres)
        .where(~is_within(Position("far_lat", "far_lon"), SITE, metres))
        .select(*PRESENCE_KEY, "ping_time", "transition")
    )


def detect_initial_transitions(
    first_fixes: DataFrame,
    campaigns: DataFrame,
    presence_changes: DataFrame,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Emit an 'enter' or 'exit' event where the zones of a client's first fix differ from their previous zones.

    `presence_changes` holds the previous state as deltas: a client is in a zone if they sum to 1.
    """
    event_key = [*PRESENCE_KEY, "ping_time"]
    current_zones = join_within_radius(
        first_fixes, get_campaign_locations(campaigns), metres
    ).select(*event_key, F.lit(1).alias("change"))
    previous_zones = presence_changes.join(first_fixes, "client_id").select(
        *event_key, -F.col("change")
    )
    return (
        current_zones.union(previous_zones)
        .groupBy(*event_key)
        .agg(
            F.when(F.sum("change") > 0, "enter")
            .when(F.sum("change") < 0, "exit")
            .alias("transition")
        )
        .where("transition IS NOT NULL")
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum entries (1) and exits (-1) per client and campaign, dropping pairs that net to zero."""
    return (
        changes.groupBy(*PRESENCE_KEY)
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
