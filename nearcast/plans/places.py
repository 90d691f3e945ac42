"""Spatial analysis: campaign overlaps and clusters, client hotspots, and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.functions.geo import CLIENT, SITE, cell_index
from nearcast.operators.components import connected_components
from nearcast.operators.linkage import find_spanning_edges
from nearcast.operators.periods import build_overlap_join_sides
from nearcast.operators.radius_join import join_within_radius_tiled
from nearcast.plans.proximity import (
    ZONE_RADIUS_M,
    get_campaign_locations,
    map_sites_to_campaigns,
    sites,
    uncovered_fixes,
)
from nearcast.scratch import materialize


def find_zone_overlaps(campaigns: DataFrame, metres: int = ZONE_RADIUS_M) -> DataFrame:
    """Return pairs of campaigns whose zones overlap while both are running.

    Joining on both location and time avoids pairing all campaigns in a site's multi-year history.
    """
    periods = get_campaign_locations(campaigns, "start_time", "end_time").where(
        F.col("start_time") < F.col("end_time")
    )
    starts, spans = build_overlap_join_sides(periods, "start_time", "end_time")
    later_campaigns = starts.toDF(
        "late", *CLIENT, "late_start", "late_end", "time_block"
    )
    earlier_campaigns = spans.toDF(
        "early", *SITE, "early_start", "early_end", "time_block"
    )
    return (
        join_within_radius_tiled(
            later_campaigns, earlier_campaigns, 2 * metres, same=["time_block"]
        )
        .where(
            "(early_start < late_start OR early_start = late_start AND early < late) AND late_start < early_end"
        )
        .select(
            F.least("early", "late").alias("campaign_a"),
            F.greatest("early", "late").alias("campaign_b"),
            "distance",
            F.col("late_start").alias("overlap_start"),
            F.least("early_end", "late_end").alias("overlap_end"),
        )
    )


def cluster_trading_areas(
    campaigns: DataFrame, metres: int = ZONE_RADIUS_M
) -> DataFrame:
    """Assign campaigns to single-linkage clusters, linking those at most `metres` apart."""
    nodes = map_sites_to_campaigns(campaigns).withColumnRenamed("site_id", "node")
    clusters = connected_components(
        nodes, find_spanning_edges(materialize(sites(campaigns)), metres)
    )
    return clusters.select(
        "adv_campaign_id",
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def find_coverage_gaps(
    fixes: DataFrame,
    campaigns: DataFrame,
    cells_per_degree: int = 100,
    metres: int = ZONE_RADIUS_M,
) -> DataFrame:
    """Count fixes and clients per grid cell, both in total and outside every running campaign's zone."""
    uncovered = uncovered_fixes(fixes, campaigns, metres)
    flagged_fixes = fixes.withColumn("missed", F.lit(False)).unionByName(
        uncovered.withColumn("missed", F.lit(True))
    )
    cell_y, cell_x = (cell_index(coordinate, cells_per_degree) for coordinate in CLIENT)
    return (
        flagged_fixes.groupBy(
            cell_y.alias("cell_y"), cell_x.alias("cell_x"), "client_id"
        )
        .agg(
            F.count_if(~F.col("missed")).alias("fixes"),
            F.count_if("missed").alias("missed"),
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.count("*").alias("clients"),
            F.sum("missed").alias("uncovered_fixes"),
            F.count_if(F.col("missed") > 0).alias("uncovered_clients"),
        )
    )


def find_hotspots(
    fixes: DataFrame, cells_per_degree: int = 500, min_clients: int = 5
) -> DataFrame:
    """Group grid cells with at least `min_clients` distinct clients into hotspots connected by side or corner.

    Each hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    min_y = -90 * cells_per_degree
    min_x = -180 * cells_per_degree
    grid_width = 360 * cells_per_degree

    def encode_cell_id(y: Column, x: Column) -> Column:
        """Encode grid indices as a row-major cell ID, wrapping at the antimeridian."""
        return (y.cast("long") - min_y) * grid_width + F.pmod(
            x - min_x, F.lit(grid_width)
        )

    def decode_cell_id(id_column: str, prefix: str) -> list[Column]:
        y = F.floor(F.col(id_column) / grid_width) + min_y
        x = F.col(id_column) % grid_width + min_x
        return [y.cast("int").alias(f"{prefix}_y"), x.cast("int").alias(f"{prefix}_x")]

    dense_cells = materialize(
        fixes.groupBy(
            encode_cell_id(
                *[cell_index(coordinate, cells_per_degree) for coordinate in CLIENT]
            ).alias("node")
        )
        .agg(F.count_distinct("client_id").alias("clients"))
        .where(F.col("clients") >= min_clients)
        .select("node", *decode_cell_id("node", "cell"), "clients")
    )
    forward_neighbours = [
        encode_cell_id(F.col("cell_y") + dy, F.col("cell_x") + dx)
        for dy, dx in [(0, 1), (1, -1), (1, 0), (1, 1)]
    ]
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    ).join(dense_cells.select(F.col("node").alias("b")), "b")
    return connected_components(dense_cells, edges).select(
        "cell_y",
        "cell_x",
        "clients",
        *decode_cell_id("component", "hotspot"),
        F.col("component_size").alias("hotspot_cells"),
    )
