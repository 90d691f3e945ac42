"""Tests that visits aggregate across batch and day boundaries without sorting one row per (fix, zone) pair."""

from random import Random

import pytest

from nearcast import schemas
from nearcast.functions.times import DAY
from nearcast.plans import movement
from tests.helpers import make_df, metres_between, placed, collect_sorted

FIX_SCHEMA = "client_id string, ping_time timestamp, lat double, lon double"


def test_long_visit_in_overlapping_zones_aggregates_to_one_row_per_zone(spark, capsys):
    fixes_df = make_df(
        spark,
        [("a", (3600 + second) * 10**6, 0.0, 0.0) for second in range(300)],
        FIX_SCHEMA,
    )
    campaigns_df = make_df(
        spark,
        [placed(site, (0.0, site / 10**4)) for site in range(20)],
        schemas.PLACED_CAMPAIGN_SCHEMA,
    )
    partial_visits_df = movement._build_partial_visits(
        fixes_df, campaigns_df, 600, 1000
    )
    partial_visits_df.explain()
    sort_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "- Sort [" in line
    ]
    assert sort_nodes and not any("site_id" in line for line in sort_nodes)
    assert (
        collect_sorted(partial_visits_df, "unix_seconds(entered_at)", "fixes", "closes")
        == [(3600, 300, True)] * 20
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_visits_match_sequential_reference_implementation(
    spark, configure, monkeypatch, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr(movement, "_PARTS_PER_TASK", 100)
    rng = Random(3)
    sites = {1: (0.0, 0.0), 2: (0.0, 0.008)}
    rows = []
    expected = []
    for client, gaps, lon_millidegrees in [
        ("roams", [1, 300, 600, 601], [0, 4, 12, 30]),
        ("stays", [599, 600], [1, 4, 7]),
    ]:
        event_time, visits_by_site_step = -2000, {}
        for step in range(320):
            gap = rng.choice(gaps)
            position = (0.0, rng.choice(lon_millidegrees) / 1000)
            event_time += gap
            rows.append((client, event_time * 10**6, *position))
            for site, point in sites.items():
                if (distance := metres_between(position, point)) <= 1000:
                    visit = (
                        visits_by_site_step.get((site, step - 1))
                        if gap <= 600
                        else None
                    )
                    if visit is None:
                        expected.append(
                            visit := [
                                client,
                                site,
                                event_time * 10**6,
                                None,
                                None,
                                0,
                                distance,
                            ]
                        )
                    visit[3:] = (
                        event_time * 10**6,
                        event_time - visit[2] // 10**6,
                        visit[5] + 1,
                        min(visit[6], distance),
                    )
                    visits_by_site_step[site, step] = visit
    campaigns_df = make_df(
        spark, [placed(*site) for site in sites.items()], schemas.PLACED_CAMPAIGN_SCHEMA
    )
    assert max(visit[4] for visit in expected) > 2 * DAY
    assert collect_sorted(
        movement.detect_visits(make_df(spark, rows, FIX_SCHEMA), campaigns_df)
    ) == sorted(map(tuple, expected))
