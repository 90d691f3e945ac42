"""Tests comparing generic operators with Python references on skewed data (a third of rows share one key)."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from nearcast.functions.times import DAY
from nearcast.operators.components import connected_components
from nearcast.operators.dedup import first_per_key, last_per_key, top_n_per_key
from nearcast.operators.max_coverage import greedy_max_coverage
from nearcast.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_exclusive_prefix_max,
    with_exclusive_prefix_sum,
)
from nearcast.operators.periods import join_period_totals
from nearcast.operators.set_overlap import find_overlapping_sets
from nearcast.operators.tiled_join import tiled_join
from nearcast.operators.timelines import (
    throttle_per_key,
    with_next_event,
    with_previous,
)
from tests.helpers import make_df, reference_components, collect_sorted

pytestmark = pytest.mark.usefixtures("scattered")


def skewed_key(rng):
    return rng.choice(["hot", f"k{rng.randrange(12)}", rng.choice(["", " ", "😀"])])


def make_timeline(seed, size):
    """Return sorted, distinct (key, epoch second) rows clustered around midnights before and after the Unix epoch."""
    rng = Random(seed)
    seconds = (
        rng.choice([-3, 0, 1, 9]) * DAY + 100 * rng.randrange(-15, 15)
        for _ in range(size)
    )
    return sorted({(skewed_key(rng), second) for second in seconds})


def make_timeline_df(spark, rows):
    return make_df(
        spark,
        [(key, second * 10**6) for key, second in rows],
        "key string, time timestamp",
    )


def make_overlapping_sets(seed):
    """Return sets by ID, sampled from overlapping ranges. Some are duplicates and all contain -1."""
    rng = Random(seed)
    sets = [
        {-1, *rng.sample(range(i % 5 * 8, i % 5 * 8 + 12), rng.randrange(11))}
        for i in range(40)
    ]
    return dict(enumerate(sets + sets[:3]))


def make_memberships_df(spark, sets):
    return make_df(
        spark,
        [(set_id, member) for set_id, members in sets.items() for member in members],
        "s long, m long",
    )


def test_dedup_preserves_whole_rows_and_groups_null_keys(spark):
    df = make_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "key string, at int, v string",
    )
    row_count = F.count("*").alias("copies")
    assert collect_sorted(first_per_key(df, ["key"], ["at"], row_count)) == [
        (None, 3, "z", 2),
        ("a", 1, None, 2),
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["at"])) == [
        (None, 4, "y"),
        ("a", 2, "x"),
    ]
    assert collect_sorted(
        top_n_per_key(df, ["key"], [F.desc("at")], 1, "rank"), "at", "rank"
    ) == [(2, 1), (4, 1)]


def test_prefix_aggregates_carry_across_blocks(spark):
    rng = Random(1)
    rows = [
        (i, rng.choice([None, *[skewed_key(rng)] * 9]), rng.randrange(-50, i + 1))
        for i in range(300)
    ]
    df = make_df(spark, rows, "at int, key string, value int")
    prefixes = {
        i: [value for _, other_key, value in rows[:i] if other_key == key]
        for i, key, _ in rows
    }

    sum_df = with_exclusive_prefix_sum(df, ["key"], ["at"], F.col("value"), "result")
    assert collect_sorted(sum_df, "at", "result") == [
        (i, sum(values)) for i, values in prefixes.items()
    ]
    max_df = with_exclusive_prefix_max(df, ["key"], ["at"], F.col("value"), "result")
    assert collect_sorted(max_df, "at", "result") == [
        (i, max(values, default=None)) for i, values in prefixes.items()
    ]


def test_range_blocks_split_hot_key_evenly(spark):
    blocks_df = assign_range_blocks(
        spark.range(8000).withColumn("key", F.lit("hot")), ["key", "id"]
    )
    assert (
        max(size for _, size in collect_sorted(blocks_df.groupBy(BLOCK_COLUMN).count()))
        < 1500
    )


@pytest.mark.parametrize("small_result", [0, 2000, 250_000])
def test_tiled_join_matches_inner_join(spark, small_result):
    rng = Random(2)
    left, right = (
        [(skewed_key(rng), i % 90) for i in range(150)] + [(None, 0)] for _ in range(2)
    )
    right += [("without partner", i) for i in range(200)]
    input_dfs = make_df(spark, left, "key string, a int"), make_df(
        spark, right, "key string, b int"
    )
    expected = sorted(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    )
    assert collect_sorted(tiled_join(*input_dfs, "key", small_result)) == expected


def test_tiled_join_spreads_duplicate_rows_across_partitions(spark):
    large_df, small_df = (
        spark.range(size).selectExpr("string(sign(id + 1)) AS key")
        for size in (100_000, 3)
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(
            tiled_join(large_df, small_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 60_000


@pytest.mark.parametrize("local_links", [0, 40, 500_000])
def test_connected_components_handles_chain_star_and_isolated_nodes(spark, local_links):
    nodes = Random(3).sample(range(-500, 500), 160)
    edges = [
        *zip(nodes[:80], nodes[1:80]),
        *[(node, nodes[80]) for node in nodes[80:130]] * 2,
        tuple(nodes[140:142]),
    ]
    result_df = connected_components(
        make_df(spark, [(node,) for node in nodes], "node long"),
        make_df(spark, edges, "a long, b long"),
        local_links,
    )
    root_by_node = reference_components(nodes, edges)
    sizes = Counter(root_by_node.values())
    assert collect_sorted(result_df) == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_size"),
    [(1, 0, 1), (5, 0, 1), (1, 0.5, 5), (2, 1, 1)],
)
def test_find_overlapping_sets_matches_brute_force(
    spark, min_shared, min_jaccard, min_size
):
    sets = make_overlapping_sets(4)
    eligible_sets = [
        (set_id, members)
        for set_id, members in sets.items()
        if len(members) >= min_size
    ]
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    ]
    expected = [
        pair for pair in pairs if pair[2] >= min_shared and pair[3] >= min_jaccard
    ]
    assert expected
    assert (
        collect_sorted(
            find_overlapping_sets(
                make_memberships_df(spark, sets), min_shared, min_jaccard, min_size
            )
        )
        == expected
    )


@pytest.mark.parametrize("leading_sets", [3, 2000])
def test_greedy_max_coverage_matches_reference_and_stops_at_full_coverage(
    spark, leading_sets
):
    sets, covered, expected = make_overlapping_sets(5), set(), []
    while (
        best := min(
            (-len(members - covered), set_id) for set_id, members in sets.items()
        )
    )[0]:
        expected.append((best[1], -best[0]))
        covered |= sets[best[1]]
    assert (
        greedy_max_coverage(make_memberships_df(spark, sets), 20, leading_sets)
        == expected
    )


def test_join_period_totals_counts_each_containing_period_once(spark):
    rng = Random(10)
    bounds = [
        rng.randrange(-(2**bits), 2**bits)
        for bits in (2, 5, 9, 20, 43)
        for _ in range(12)
    ] + [255, 256, 4096]
    periods = [
        (skewed_key(rng), rng.choice(bounds), rng.choice(bounds)) for _ in range(600)
    ]
    probes = sorted(
        {
            (skewed_key(rng), bound + offset)
            for bound in bounds * 3
            for offset in (-1, 0, 1)
        }
    )
    result_df = join_period_totals(
        make_df(spark, probes, "key string, at long"),
        make_df(
            spark,
            periods + [("hot", None, 5)],
            "key string, first_second long, last_second long",
        ),
        ["key"],
        F.col("at"),
        [F.count("*").alias("periods")],
    )
    expected = Counter(
        (key, ts)
        for key, ts in probes
        for k, start, end in periods
        if k == key and start <= ts <= end
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted(result_df.groupBy("key", "at").sum("periods"))
    } == expected


def test_with_previous_looks_back_across_days(spark):
    rows = make_timeline(6, 200)
    result_df = with_previous(make_timeline_df(spark, rows), "key", "time", [])
    assert collect_sorted(
        result_df, "key", "unix_seconds(time)", "unix_seconds(previous.time)"
    ) == [
        (key, time, max((t for k, t in rows if k == key and t < time), default=None))
        for key, time in rows
    ]


def test_with_next_event_handles_simultaneous_later_and_missing_events(spark):
    probes = sorted(make_timeline(7, 150) * 2)
    events = make_timeline(8, 100) * 2
    result_df = with_next_event(
        make_timeline_df(spark, probes),
        make_timeline_df(spark, events),
        "key",
        "time",
        "next",
    )
    assert collect_sorted(
        result_df, "key", "unix_seconds(time)", "unix_seconds(next)"
    ) == [
        (key, time, min((t for k, t in events if k == key and t >= time), default=None))
        for key, time in probes
    ]


def test_throttled_row_does_not_extend_cooldown(spark):
    rows, expected = make_timeline(9, 500), []
    for key, time in rows:
        if not expected or expected[-1][0] != key or time - expected[-1][1] >= 600:
            expected.append((key, time))
    assert (
        collect_sorted(
            throttle_per_key(make_timeline_df(spark, rows), ["key"], "time", 600),
            "key",
            "unix_seconds(time)",
        )
        == expected
    )
