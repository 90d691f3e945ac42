"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from nearcast.operators.dedup import top_n_per_key
from nearcast.operators.tiled_join import tiled_join
from nearcast.queries import movement, pings, proximity
from nearcast.queries.export import ExportDataset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", columns) for columns in keys]


def test_radius_join_broadcasts_small_site_table_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(proximity.geo_radius_join(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and not get_shuffle_keys(plan)
    assert "Python" not in plan
    assert "msg_key" not in plan and "description" not in plan
    assert "LessThanOrEqual(point_lat,90.0)" in plan


def test_radius_join_shuffles_by_cell_for_large_site_table(
    spark, scattered, sample_dir, plan_of
):
    plan = plan_of(proximity.geo_radius_join(spark, sample_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert get_shuffle_keys(plan) == ["_cell", "_site_cell"]


def test_field_filters_do_not_reparse_json(spark, sample_dir, plan_of):
    assert (
        plan_of(ExportDataset(spark, sample_dir).fixes()).count(
            "from_json(StructField(client_id"
        )
        == 1
    )


def test_ping_dedup_partially_aggregates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(pings.ping_dedup(spark, sample_dir))
    assert get_shuffle_keys(plan) == ["ping_time, client_id"]
    assert "partial_min_by" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_key(
            spark.range(99).selectExpr("id", "id % 3 AS key"),
            ["key"],
            ["id"],
            3,
            "rank",
        )
    )
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning")


def test_tiled_join_sorts_both_sides_before_numbering_rows(spark, plan_of):
    left_df, right_df = (
        spark.range(99).selectExpr("id % 2 AS key", f"id AS {name}") for name in "ab"
    )
    plan = plan_of(tiled_join(left_df, right_df, "key", small_result=0))
    assert len(re.findall(r"Arguments: \[xxhash64\(key.* ASC", plan)) == 2


def test_campaign_visits_aggregates_fixes_before_per_site_shuffle(
    spark, sample_dir, plan_of
):
    shuffle_keys = get_shuffle_keys(
        plan_of(movement.campaign_visits(spark, sample_dir))
    )
    assert [
        keys for keys in shuffle_keys if "site_id" in keys and "client_id" in keys
    ] == ["client_id, site_id, lane"]
