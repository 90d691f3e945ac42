"""Test the helpers that limit join skew and training sample size."""

from collections import Counter

from pyspark.sql import functions as F

from nearcast.llm.corpus import sample_training_docs
from nearcast.operators.hot_keys import HotKeys
from tests.helpers import collect_sorted


def test_join_spreads_hot_key_across_partitions(spark, scattered, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    lookup_df = spark.range(998).selectExpr("id AS key", "-id AS value")
    joined_df = HotKeys(skewed_df.groupBy("key").count()).join(
        skewed_df, lookup_df, "key", "id", "left"
    )
    actual = collect_sorted(joined_df, "id", "value", "spark_partition_id()")
    assert [row[:2] for row in actual] == collect_sorted(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert max(Counter(row[2] for row in actual).values()) < 2 * 60_000 / 16


def test_training_sample_caps_each_label_and_keeps_all_rare_label_rows(spark):
    docs = spark.range(5_000).selectExpr(
        "least(id, 3000) AS doc_id", "string(id) AS text", "id < 20 AS label"
    )
    label_counts = dict(
        collect_sorted(
            sample_training_docs(docs, docs, 100).groupBy("label").agg(F.count("*"))
        )
    )
    assert label_counts[True] == 20 and 80 <= label_counts[False] <= 100
