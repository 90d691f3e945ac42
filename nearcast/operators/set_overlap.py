"""Exact set similarity self-join using prefix filtering.

A set that must share n members with a partner can skip its n - 1 most frequent members (the suffix),
because one of the others (the prefix) must be shared too (Chaudhuri, Ganti and Kaushik, 2006).
Candidates therefore come only from each set's rarer members, and a member in every suffix generates
none. Suffix members are verified afterwards, for the remaining candidates only. For that, each set
is hashed into pages of limited size, and a candidate is joined once to each partner page that could
contain one of its suffix members: usually just one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.operators.ordered import with_row_index
from nearcast.operators.tiled_join import tiled_join
from nearcast.scratch import materialize

# Prevents floating-point error from discarding a pair that is exactly at a threshold.
_TOLERANCE = 1 - 1e-12
_MEMBERS_PER_PAGE = 128


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_size: int = 1,
) -> DataFrame:
    """Return pairs `set_a` < `set_b` whose `shared` member count and `jaccard` index meet both thresholds.

    `memberships` has two columns, a set and one of its members, with no duplicates or nulls, and is
    read several times. Sets with fewer than `min_size` members are ignored.
    """
    size = F.col("size")
    partner_size = F.col("partner_size")
    prefix_overlap = F.col("shared_rare")
    suffix_length = (
        F.greatest(
            F.lit(min_shared), F.ceil(size * (min_jaccard * _TOLERANCE)), F.lit(1)
        )
        - 1
    )
    in_suffix = F.col("more_popular") < suffix_length

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap >= min_jaccard * _TOLERANCE * (size + partner_size - overlap)
        )

    members = materialize(
        _rank_members(memberships.toDF("set", "member"), max(min_size, min_shared))
    )
    # Any shared member that is not in both prefixes is in the suffix of the set whose prefix ends first.
    prefix_ends = members.where(F.col("more_popular") == suffix_length).selectExpr(
        "set", "struct(popularity, member) AS end"
    )
    prefixes = (
        members.where(~in_suffix)
        .join(prefix_ends, "set")
        .select("member", "set", "size", "end")
    )
    pair_cols = ["set", "partner", "size", "partner_size"]
    candidates = (
        tiled_join(
            prefixes,
            prefixes.toDF("member", "partner", "partner_size", "partner_end"),
            "member",
        )
        .where("end < partner_end OR (end = partner_end AND set < partner)")
        .where(meets_thresholds(F.least(size, partner_size)))
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_rare"))
        .where(meets_thresholds(prefix_overlap + suffix_length))
    )

    suffixes = _group_into_pages(
        members.where(in_suffix), F.floor(F.col("more_popular") / _MEMBERS_PER_PAGE)
    ).drop("page")
    pages = _group_into_pages(members, _page_id(F.col("member"), size)).toDF(
        "partner", "page", "held"
    )
    probe_page_ids = F.array_distinct(
        F.transform("members", lambda member: _page_id(member, partner_size))
    )
    overlap = F.col("shared")
    # Force a sort-merge join: the pages contain every membership, but compress so well that Spark might broadcast them.
    return (
        candidates.join(suffixes, "set", "left")
        .withColumn("page", F.explode_outer(probe_page_ids))
        .withColumn(
            "members",
            F.filter(
                "members",
                lambda member: _page_id(member, partner_size) == F.col("page"),
            ),
        )
        .join(pages.hint("merge"), ["partner", "page"], "left")
        .groupBy(*pair_cols, prefix_overlap)
        .agg(
            (
                prefix_overlap
                + F.zeroifnull(
                    F.sum(F.array_size(F.array_intersect("members", "held")))
                )
            ).alias("shared")
        )
        .where(meets_thresholds(overlap))
        .select(
            F.least("set", "partner").alias("set_a"),
            F.greatest("set", "partner").alias("set_b"),
            overlap,
            (overlap / (size + partner_size - overlap)).alias("jaccard"),
        )
    )


def _rank_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Keep members that occur in multiple sets and add `more_popular`, their zero-based frequency rank per set.

    Members are replaced with numeric ids, which are materialized so that all consumers see the same ones.
    """
    sizes = (
        memberships.groupBy("set")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    frequencies = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("popularity"))
        .where(F.col("popularity") > 1)
    )
    member_ids = materialize(
        frequencies.withColumn("number", F.monotonically_increasing_id())
    )
    shared_members = memberships.join(member_ids, "member").selectExpr(
        "set", "number AS member", "popularity"
    )
    return with_row_index(
        shared_members.join(sizes, "set"),
        ["set"],
        [F.desc("popularity"), F.desc("member")],
        "more_popular",
    )


def _page_id(member: Column, set_size: Column) -> Column:
    """Return the page that `member` hashes to in a set of the given size."""
    return F.pmod(F.xxhash64(member), F.ceil(set_size / _MEMBERS_PER_PAGE))


def _group_into_pages(members: DataFrame, page_id: Column) -> DataFrame:
    return members.groupBy("set", page_id.alias("page")).agg(
        F.collect_list("member").alias("members")
    )
