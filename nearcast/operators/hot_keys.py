"""Salted lookup joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOT_KEYS_PER_TASK = 4
_NEVER_HOT = 200


class HotKeys:
    """The most frequent keys of a table and the number of salt buckets a join uses for each.

    `counts` has the key columns followed by a row count. At most four keys per shuffle partition
    are collected, so any key beyond that limit has less than a quarter of one task's share of the rows.
    """

    def __init__(self, counts: DataFrame):
        spark = counts.sparkSession
        max_hot_keys = _HOT_KEYS_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        keys = [f"key_{i}" for i in range(len(counts.columns) - 1)]
        frequent_keys = counts.toDF(*keys, "rows").where(F.col("rows") > _NEVER_HOT)
        hot_keys = frequent_keys.orderBy(F.desc("rows")).limit(max_hot_keys).toArrow()
        self._parts = None
        if hot_keys.num_rows:
            rows_per_bucket = max(
                sum(hot_keys["rows"].to_pylist()) / max_hot_keys, _NEVER_HOT
            )
            self._parts = spark.createDataFrame(hot_keys).select(
                *keys, F.ceil(F.col("rows") / rows_per_bucket).cast("int")
            )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str | Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Return `df.join(lookup, key, how)`, salting hot keys with a hash of the `spread_by` column."""
        keys = [key] if isinstance(key, str) else list(key)
        if self._parts is None:
            return df.join(lookup, keys, how)
        bucket_counts = F.broadcast(self._parts.toDF(*keys, "_parts"))
        num_buckets = F.coalesce("_parts", F.lit(1))
        df = df.join(bucket_counts, keys, "left").withColumn(
            "_part", F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")
        )
        lookup = lookup.join(bucket_counts, keys, "left").withColumn(
            "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return (
            df.drop("_parts")
            .join(lookup.drop("_parts"), [*keys, "_part"], how)
            .drop("_part")
        )
