"""Tests for the invariants and error bounds of queries that have no single expected result."""

import math
from collections import Counter

import pytest

from nearcast import batch
from nearcast.plans.pings import find_heavy_hitters
from nearcast.queries import definitions as sql
from nearcast.queries import pings, proximity, reach
from nearcast.queries.export import EXPORTED_AT, ExportDataset
from nearcast.sources.base import Batch
from nearcast.sources.tables import NumberedTable, ParquetTable, VersionedTable
from tests.compare import to_sorted_tuples, run_sql
from tests.helpers import collect_sorted

ARRIVALS_CTE = f"""{sql.PINGS_CTE},
arrivals AS (
    SELECT *, coalesce(epoch(max(ping_time) OVER earlier) - epoch(ping_time) >= 600, false) AS late FROM pings
    WINDOW earlier AS (ORDER BY {sql.ARRIVAL_ORDER_ASC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    return to_sorted_tuples(run_sql(data_dir, query))


def assert_once_unless_late(actual, expected):
    """Assert that `actual` has no duplicate or unexpected rows and omits only late rows.

    `expected` lists every possible row, each with a trailing flag that is true if the row may be dropped as late.
    """
    assert len(set(actual)) == len(actual)
    assert (
        {row[:-1] for row in expected if not row[-1]}
        <= set(actual)
        <= {row[:-1] for row in expected}
    )


def test_stream_deduplication_loses_only_late_pings(spark, data_dir):
    non_null_client_cte = ARRIVALS_CTE.replace(
        "AS late FROM pings", "AS late FROM pings WHERE client_id IS NOT NULL"
    )
    ping_keys_sql = "SELECT client_id, ping_time, bool_and(late) FROM arrivals WHERE ping_time IS NOT NULL GROUP BY ALL"
    actual = collect_sorted(pings.ping_dedup_stream(spark, data_dir))
    assert_once_unless_late(
        actual,
        run_reference_query(data_dir, f"WITH {non_null_client_cte} {ping_keys_sql}"),
    )


@pytest.mark.parametrize("instalments", [1, 7])
def test_expiring_ads_are_independent_of_batch_boundaries(
    spark, sample_dir, instalments
):
    ads_df = proximity.proximity_ads_expiring_stream(
        spark, sample_dir, instalments=instalments
    )
    assert collect_sorted(ads_df) == run_reference_query(
        sample_dir, proximity.PROXIMITY_ADS_EXPIRING_STREAM_SQL
    )


def test_weekly_reach_approximates_exact_count(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        f"""WITH {sql.PINGS_CTE}, {sql.PLACED_CAMPAIGNS_CTE}, {sql.near("pings")},
        dated AS (SELECT *, {sql.utc_date("ping_time")} AS day FROM near WHERE {sql.IS_VALID_PING})
        SELECT adv_campaign_id, date_trunc('week', day)::DATE AS week, count(DISTINCT day), count(DISTINCT client_id)
        FROM dated GROUP BY GROUPING SETS ((adv_campaign_id, week), (week))""",
    )
    actual = collect_sorted(reach.campaign_reach_approx(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        f"""WITH {sql.PINGS_CTE}
        SELECT {sql.utc_date("msg_timestamp")}, list_sort(list((epoch_us(msg_timestamp) - epoch_us(ping_time)) / 1e6))
        FROM pings WHERE ping_time IS NOT NULL GROUP BY 1""",
    )
    actual = collect_sorted(pings.ping_delay_quantiles(spark, data_dir))
    for (day, count, late_count, *estimates), (expected_day, delays) in zip(
        actual, expected, strict=True
    ):
        assert (day, count, late_count) == (
            expected_day,
            len(delays),
            sum(delay > 600 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count), count)
            assert (
                delays[min_rank - 1] - 0.001 <= estimate <= delays[max_rank - 1] + 0.001
            )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        client for client, count in exact_counts.items() if count >= 0.001 * total
    } <= {row[0] for row in actual}
    for client, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[client] >= 0.0008 * total
        assert abs(estimate - exact_counts[client]) <= 0.0002 * total


def test_finds_all_heavy_hitters(spark, data_dir):
    counts_sql = f"WITH {sql.PINGS_CTE} SELECT client_id, count(*) FROM pings WHERE client_id IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        collect_sorted(pings.heavy_clients_approx(spark, data_dir)),
        dict(run_reference_query(data_dir, counts_sql)),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    client_expr = "CASE WHEN id % 1000 = 1 THEN 'on the limit' WHEN id % 2000 = 2 THEN 'light' WHEN id % 3 = 0 THEN '' END"
    pings_df = spark.range(600_000).selectExpr(
        f"coalesce({client_expr}, string(id)) AS client_id"
    )
    exact_counts = Counter(pings_df.toArrow()["client_id"].to_pylist())
    assert_heavy_hitters(collect_sorted(find_heavy_hitters(pings_df)), exact_counts)


def test_catch_up_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = ExportDataset(spark, awkward_dir)
    table = ParquetTable(str(tmp_path))
    table.write(dataset.feedback(), Batch.fresh())
    args = (
        dataset.campaign_topic,
        dataset.subscriber_table,
        NumberedTable(table),
        EXPORTED_AT,
    )
    assert not batch.catch_up(spark, *args).isEmpty()
    assert batch.catch_up(spark, *args).isEmpty()


def test_merge_and_repair_are_idempotent(spark, awkward_dir, tmp_path):
    dataset = ExportDataset(spark, awkward_dir)
    table = VersionedTable(str(tmp_path / "feedback"))

    def merge_and_collect(source):
        batch.merge_replies(
            spark,
            source,
            dataset.reply_table,
            table,
            ParquetTable(str(tmp_path / "strays")),
        )
        return collect_sorted(table.read(spark))

    def repair_and_collect():
        batch.repair_feedback(spark, table, table)
        return collect_sorted(table.read(spark))

    assert merge_and_collect(dataset.feedback_table) == merge_and_collect(table)
    assert repair_and_collect() == repair_and_collect()
    rejection_reasons = dict(
        collect_sorted(
            ParquetTable(str(tmp_path / "strays")).read(spark), "reply_id", "reason"
        )
    )
    assert rejection_reasons.pop(900) == "unmatched"
    assert set(rejection_reasons.values()) == {"incomplete"}


def test_accepted_and_rejected_pings_reconcile_with_topic(spark, awkward_dir, tmp_path):
    topic = ExportDataset(spark, awkward_dir).ping_topic
    outputs = [ParquetTable(str(tmp_path / name)) for name in ("accepted", "rejected")]
    batch.screen_ping_topic(spark, topic, *outputs)
    accepted, rejected, records = (
        collect_sorted(t.read(spark), "msg_partition", "msg_offset")
        for t in [*outputs, topic]
    )
    assert sorted(accepted + rejected) == records
