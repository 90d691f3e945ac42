"""Shared helpers for normalizing, deduplicating and sampling document tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.joins import broadcast_if_small
from nearcast.operators.dedup import top_n_per_key
from nearcast.scratch import materialize

_SAMPLE_SHARD_ROWS = 16


def text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep the row with the maximum text for each `key`, breaking ties by a hash of the whole row."""
    row = F.struct(docs["*"])
    sort_key = F.struct(text_or_empty(docs), F.xxhash64(row.cast("string")))
    return (
        docs.groupBy(key.alias("key"))
        .agg(F.max_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum text for each `doc_id`, dropping rows with a null id.

    Duplicate detection scans only the id column; full rows are grouped only for duplicate ids.
    """
    docs = docs.where(docs["doc_id"].isNotNull())
    duplicate_ids_df = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids_df.count() == 0:
        return docs
    duplicate_ids_df = broadcast_if_small(materialize(duplicate_ids_df))
    join_condition = docs["doc_id"] == duplicate_ids_df["doc_id"]
    deduplicated_df = deduplicate_by_key(
        docs.join(duplicate_ids_df, join_condition, "semi"), F.col("doc_id")
    )
    return docs.join(duplicate_ids_df, join_condition, "anti").union(deduplicated_df)


def sample_training_docs(
    docs: DataFrame, labels_df: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` full documents per label, selected by a hash of their id (`draw`).

    `labels_df` has the columns `doc_id` and `label`; rows with a null in either are ignored. The
    result has `label`, `draw` and `text`. Sampling is sharded within each label to limit skew.
    """
    num_shards = math.ceil(max_per_label / _SAMPLE_SHARD_ROWS)
    hashed_df = (
        labels_df.select(F.col("doc_id").cast("long"), "label")
        .dropna()
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sharded_df = hashed_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
    sampled_ids_df = materialize(
        top_n_per_key(
            sharded_df,
            ["label", "shard"],
            ["draw"],
            max_per_label // num_shards,
            "place",
        )
    )
    sample_df = select_id_and_text(docs).join(
        broadcast_if_small(sampled_ids_df), "doc_id"
    )
    return sample_df.groupBy("label", "draw").agg(F.max("text").alias("text"))
