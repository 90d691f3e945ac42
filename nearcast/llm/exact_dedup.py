"""Exact deduplication by tree-merging sorted runs of digests, using only built-in functions.

Each input partition is pre-aggregated into a sorted run with one entry per digest. The runs are then
merged in a binomial exchange with radix `fan_in`: each round combines runs whose ids differ only in
the last digit and splits the result into slices by digest range. Each node therefore merges `fan_in`
slices and stays the size of one leaf, even at the root. A node emits one entry per distinct text,
regardless of the number of duplicates.

Entries merge only if both the SHA-256 digest and an independent checksum match, retaining the id
selected by the keep policy. Finally, each group's texts are compared byte for byte to detect collisions.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.corpus import select_id_and_text, deduplicate_by_key, text_or_empty
from nearcast.llm.joins import broadcast_if_small, is_broadcastable
from nearcast.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]
_IDENTITY = ["digest", "checksum"]


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept`, and its text's SHA-256 `digest` and `checksum`.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per text is marked
    `kept`: the one with the smallest or largest id, reported in `keep_id`. Identical rows are counted
    separately and at most one is kept. Null ids rank last. Other columns are ignored, and empty input
    gives empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    normalized_df = select_id_and_text(docs)
    hashed_df, groups_df = _tree_aggregate_digests(normalized_df, _digest, keep, fan_in)
    if _has_hash_collision(normalized_df, groups_df):
        # Distinct texts collided on both hashes. Re-aggregate with the full text appended to the digest.
        hashed_df, groups_df = _tree_aggregate_digests(
            normalized_df,
            lambda text: F.concat(_digest(text), text.cast("binary")),
            keep,
            fan_in,
        )

    # Salt the join key by blocks of 1024 rows so that a huge duplicate group does not end up in one task.
    hashed_df = hashed_df.withColumn("stretch", F.shiftright("row", 10))
    salted_groups_df = (
        hashed_df.select("stretch", *_IDENTITY).distinct().join(groups_df, _IDENTITY)
    )
    is_unique = F.col("keeper").isNull()
    return hashed_df.join(salted_groups_df, ["stretch", *_IDENTITY], "left").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        F.substring("digest", 1, 32).alias("digest"),
        "checksum",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Keep one row per distinct text, as selected by `mark_exact_duplicates`, preserving all columns."""
    has_keep_id = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeats_keeper")
    duplicates_df = materialize(
        mark_exact_duplicates(docs, keep)
        .where("NOT kept")
        .select("doc_id", "checksum", has_keep_id)
        .distinct()
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
            _checksum(text_or_empty(docs)) == keys_df["checksum"]
        )
        return docs.join(broadcast_if_small(keys_df), join_condition, how)

    # The anti join also removes a kept row if a duplicate has the same id and text, so add one back.
    restore_keys_df = duplicates_df.where("repeats_keeper")
    remaining_df = filter_by_keys(duplicates_df, "anti")
    return (
        remaining_df
        if restore_keys_df.count() == 0
        else remaining_df.union(
            deduplicate_by_key(
                filter_by_keys(restore_keys_df, "semi"), text_or_empty(docs)
            )
        )
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _checksum(text: Column) -> Column:
    return F.xxhash64(text)


def _tree_aggregate_digests(
    docs: DataFrame, digest: Callable[[Column], Column], keep: KeepPolicy, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row hashes and row ids, and the fully merged groups for texts that have duplicates."""
    hashed_df = materialize(
        docs.select(
            "doc_id",
            digest(F.col("text")).alias("digest"),
            _checksum(F.col("text")).alias("checksum"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    agg_func, nulls_last = (
        (F.min, F.isnull("doc_id"))
        if keep == "smallest"
        else (F.max, F.isnotnull("doc_id"))
    )
    sort_key = F.struct(nulls_last.alias("order"), "doc_id", "row")

    def merge_entries(entries_df: DataFrame, *node_cols: str) -> DataFrame:
        # Min/max over structs forces a sort aggregation: a single pass that preserves digest order.
        agg_exprs = [
            agg_func("keeper").alias("keeper"),
            F.sum("group_size").alias("group_size"),
        ]
        return (
            entries_df.sortWithinPartitions(*node_cols, *_IDENTITY)
            .groupBy(*node_cols, *_IDENTITY)
            .agg(*agg_exprs)
        )

    entries_df = merge_entries(
        hashed_df.withColumns({"keeper": sort_key, "group_size": F.lit(1)}), "run"
    )
    num_runs = 1 + (hashed_df.agg(F.max("run")).first()[0] or 0)
    num_slices = 1
    digest_fraction = (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("double") / 2**32
    )
    while num_slices < num_runs:
        num_slices *= fan_in
        next_level_df = entries_df.withColumns(
            {
                "run": F.floor(F.col("run") / fan_in),
                "slice": F.floor(digest_fraction * num_slices),
            }
        )
        entries_df = merge_entries(
            next_level_df.repartition("run", "slice"), "run", "slice"
        )
    return hashed_df, materialize(
        entries_df.where("group_size > 1").select(*_IDENTITY, "keeper", "group_size")
    )


def _has_hash_collision(docs: DataFrame, groups_df: DataFrame) -> bool:
    """Check whether any group has multiple distinct texts. Texts are deduplicated map-side before the shuffle."""
    texts_df = docs.select(_checksum(F.col("text")).alias("checksum"), "text")
    if is_broadcastable(groups_df.count()):
        texts_df = texts_df.join(
            F.broadcast(groups_df.select("checksum")), "checksum", "semi"
        )
    return (
        texts_df.distinct()
        .groupBy("checksum", _digest(F.col("text")))
        .count()
        .where("count > 1")
        .count()
        > 0
    )
