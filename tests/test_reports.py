"""Tests for reports on small handwritten datasets whose results can be verified without reference SQL."""

from datetime import date

from nearcast import batch, schemas
from nearcast.functions.times import DAY, HOUR
from nearcast.models.traffic import forecast_traffic
from nearcast.plans.feedback import compute_fatigue
from nearcast.plans.footfall import walk_ins
from nearcast.plans.movement import compute_trip_flows
from nearcast.queries.export import EXPORTED_AT as NOW
from nearcast.queries.export import ExportDataset
from nearcast.sources.tables import VersionedTable
from tests.awkward import step
from tests.helpers import make_df, placed, collect_sorted

CAMPAIGN_LOCATION = (48.105, 11.505)
STREET = step(CAMPAIGN_LOCATION, 500, 0)
NEXT_DISTRICT = step(CAMPAIGN_LOCATION, 1500, 0)
WEEK = 7 * DAY


def fixes(spark, *rows):
    fix_rows = [
        (client, second * 10**6, *position) for client, second, position in rows
    ]
    return make_df(
        spark, fix_rows, "client_id string, ping_time timestamp, lat double, lon double"
    )


def make_single_campaign_df(spark):
    return make_df(
        spark, [placed(1, CAMPAIGN_LOCATION)], schemas.PLACED_CAMPAIGN_SCHEMA
    )


def earlier_deliveries(spark, *epoch_seconds):
    rows = [
        (f"campaign-{i}", "ann", second, None) for i, second in enumerate(epoch_seconds)
    ] * 2
    deliveries_df = make_df(
        spark,
        rows,
        "adv_campaign_id string, client_id string, trigger_datetime_created int, feedback string",
    )
    return dict(
        collect_sorted(
            compute_fatigue(deliveries_df), "earlier_deliveries", "deliveries"
        )
    )


def test_fatigue_increases_with_each_same_day_delivery(spark):
    assert earlier_deliveries(
        spark, NOW + 8 * HOUR, NOW + 9 * HOUR, NOW + 10 * HOUR
    ) == {0: 1, 1: 1, 2: 1}


def test_fatigue_window_spans_one_week_and_excludes_current_second(spark):
    assert earlier_deliveries(spark, NOW, NOW) == {0: 2}
    assert earlier_deliveries(spark, -1, WEEK - 1, 2 * WEEK) == {0: 2, 1: 1}


def test_walk_ins_counts_client_days_starting_off_site(spark):
    visitor = [
        ("ann", 100, STREET),
        ("ann", 400, CAMPAIGN_LOCATION),
        ("ann", DAY + 100, STREET),
        ("ann", DAY + 200, CAMPAIGN_LOCATION),
    ]
    starts_on_site = [
        ("bob", 100, CAMPAIGN_LOCATION),
        ("bob", 200, STREET),
        ("bob", 300, CAMPAIGN_LOCATION),
    ]
    after_midnight = [("cy", DAY - 1, STREET), ("cy", DAY, CAMPAIGN_LOCATION)]
    non_visitors = [("di", 100, STREET), ("ed", 100, NEXT_DISTRICT)]
    result_df = walk_ins(
        fixes(spark, *visitor, *starts_on_site, *after_midnight, *non_visitors),
        make_single_campaign_df(spark),
    )
    assert collect_sorted(result_df) == [(1, 4, 2, 0.5, 200.0)]


def test_trip_spans_midnight_and_ends_after_inactivity_gap(spark):
    overnight_trip = [
        ("ann", DAY - 600, CAMPAIGN_LOCATION),
        ("ann", DAY, STREET),
        ("ann", DAY + 600, NEXT_DISTRICT),
    ]
    overnight_trip.append(("ann", DAY + 1201, CAMPAIGN_LOCATION))
    short_trip = [("bob", HOUR, CAMPAIGN_LOCATION), ("bob", HOUR + 101, NEXT_DISTRICT)]
    round_trip = [
        ("cy", HOUR, CAMPAIGN_LOCATION),
        ("cy", HOUR + 300, NEXT_DISTRICT),
        ("cy", HOUR + 600, CAMPAIGN_LOCATION),
    ]
    assert collect_sorted(
        compute_trip_flows(fixes(spark, *overnight_trip, *short_trip, *round_trip))
    ) == [(4810, 1150, 4811, 1150, 2, 2, 650.5)]


def test_forecast_uses_history_of_any_age(spark):
    old_fixes_df = fixes(spark, ("ann", NOW - 400 * DAY, CAMPAIGN_LOCATION))
    forecast_df = forecast_traffic(
        old_fixes_df, make_single_campaign_df(spark), date(2024, 5, 17)
    )
    assert collect_sorted(forecast_df, "round(predicted_clients, 9)") == [(1.0,)] * 3


def test_build_profiles_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = ExportDataset(spark, awkward_dir)
    profiles_table = VersionedTable(str(tmp_path))
    results = []
    sources = (
        dataset.ping_topic,
        dataset.subscriber_table,
        dataset.feedback_table,
        dataset.reply_table,
    )
    for _ in range(2):
        batch.build_profiles(spark, *sources, profiles_table)
        results.append(collect_sorted(profiles_table.read(spark)))
    assert results[0] == results[1] != []
