"""Greedy maximum coverage with lazy evaluation of marginal gains.

A set's marginal gain can only decrease as other sets are picked. The full table is therefore ranked
once, and picks come from a shortlist of the top sets for as long as they provably outrank all the
others; only then is the table ranked again. The result matches the standard greedy algorithm.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.scratch import materialized


class Pick(NamedTuple):
    set_id: int
    gain: int

    def beats(self, other: "Pick") -> bool:
        return (-self.gain, self.set_id) < (-other.gain, other.set_id)


def greedy_max_coverage(
    memberships: DataFrame, max_picks: int, shortlist_size: int = 2000
) -> list[Pick]:
    """Pick up to `max_picks` sets by marginal gain, breaking ties by lowest id and skipping zero-gain sets.

    `memberships` has two columns, an integer set id and one of its members, and may contain duplicates.
    """
    picks: list[Pick] = []
    with materialized(memberships.toDF("set", "member").distinct()) as deduplicated:
        while len(picks) < max_picks and (
            ranking := _top_sets_by_gain(deduplicated, picks, shortlist_size + 1)
        ):
            top_sets, best_excluded = ranking[:shortlist_size], ranking[shortlist_size:]
            ids = ",".join(str(pick.set_id) for pick in picks + top_sets)
            picks.append(top_sets[0])
            with materialized(deduplicated.where(f"`set` IN ({ids})")) as shortlist:
                while len(picks) < max_picks and (
                    best := _top_sets_by_gain(shortlist, picks, 1)
                ):
                    if best_excluded and not best[0].beats(best_excluded[0]):
                        break
                    picks += best
    return picks


def _top_sets_by_gain(memberships: DataFrame, picks: list[Pick], n: int) -> list[Pick]:
    covered = memberships.where(
        F.col("set").isin([pick.set_id for pick in picks])
    ).select("member")
    gains = memberships.join(covered, "member", "left_anti").groupBy("set").count()
    return [Pick(*row) for row in gains.orderBy(F.desc("count"), "set").take(n)]
