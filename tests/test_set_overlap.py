"""Tests that candidate pairs are verified against pages (chunks) of each set rather than one member at a time."""

import re
from itertools import combinations
from random import Random

import pytest

from nearcast.operators.set_overlap import find_overlapping_sets
from tests.helpers import make_df, collect_sorted


def test_candidate_verification_avoids_per_member_shuffle(spark, scattered, capsys):
    pairs_df = find_overlapping_sets(
        spark.range(60).selectExpr("id % 6", "md5(string(id div 6))"), min_shared=5
    )
    pairs_df.explain()
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    assert shuffle_keys and not any(
        "partner" in keys and "member" in keys for keys in shuffle_keys
    )
    assert collect_sorted(pairs_df) == [
        (a, b, 10, 1.0) for a, b in combinations(range(6), 2)
    ]


@pytest.mark.parametrize("min_shared, min_jaccard", [(5, 0.0), (1, 0.5)])
def test_shared_members_are_counted_once_across_pages(spark, min_shared, min_jaccard):
    rng = Random(4)
    sets = dict(
        enumerate(
            set(rng.sample(range(900), size))
            for size in (5, 6, 9, 40, 128, 129, 600, 700, 900)
        )
    )
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    expected = [
        pair for pair in pairs if pair[2] >= min_shared and pair[3] >= min_jaccard
    ]
    rows = [
        (set_id, str(member)) for set_id, members in sets.items() for member in members
    ]
    result_df = find_overlapping_sets(
        make_df(spark, rows, "name long, member string"), min_shared, min_jaccard
    )
    assert expected and collect_sorted(result_df) == expected
