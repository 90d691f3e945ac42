"""An inner equi-join for keys that are skewed on both sides.

Adaptive query execution splits partitions by input size, so it misses output skew: ten thousand
messages of one chain and a million of its subscribers total a few megabytes but join to ten billion
rows. This join counts rows per key first, salts both sides of each hot key, and gives every pair of
salt buckets (a tile) its own shuffle key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tiles are hash-partitioned across tasks; this many per task keeps the load roughly balanced.
_TILES_PER_TASK = 32


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, small_result: int = 250_000
) -> DataFrame:
    """Return `left.join(right, key)`, balanced across tasks unless it has at most `small_result` rows.

    Both inputs are read more than once; cache them if they are expensive to compute.
    """
    spark = left.sparkSession
    key_stats = (
        left.selectExpr(key, "true AS _is_left")
        .union(right.selectExpr(key, "false"))
        .dropna()
        .groupBy(key)
        .agg(
            F.expr("count_if(_is_left) AS _left"),
            F.expr("count_if(NOT _is_left) AS _right"),
        )
        # An unmatched key produces no output, but its rows still have to be shuffled and sorted.
        .selectExpr(
            "*",
            "double(_left) * _right AS _pairs",
            "greatest(double(_left) * _right, _left, _right) AS _work",
        )
    )
    num_pairs, total_cost, max_key_cost = key_stats.agg(
        F.sum("_pairs"), F.sum("_work"), F.max("_work")
    ).first()
    if (num_pairs or 0) <= small_result:
        return left.join(right, key)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_cols, tile_cost = (
        [],
        max(total_cost / num_partitions, small_result) / _TILES_PER_TASK,
    )
    if max_key_cost > tile_cost:
        salt_cols = ["_left", "_right"]
        bucket_count_exprs = [
            f"1 + floor({side} / sqrt({tile_cost}D)) AS {side}" for side in salt_cols
        ]
        # Each hot key exceeds a fixed share of the total cost, so there are at most 32 of them per task.
        # Collect them once so that both sides use the same bucket counts even if a source changes.
        bucket_counts = spark.createDataFrame(
            key_stats.where(F.col("_work") > tile_cost)
            .selectExpr(key, *bucket_count_exprs)
            .toArrow()
        )
        left = _assign_tiles(left, bucket_counts, key, own="_left", other="_right")
        right = _assign_tiles(right, bucket_counts, key, own="_right", other="_left")

    # An explicit partition count stops AQE from coalescing these small inputs into a few overloaded tasks.
    left, right = (
        side.repartition(num_partitions, key, *salt_cols) for side in (left, right)
    )
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def _assign_tiles(
    df: DataFrame, bucket_counts: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket of its own side and replicate it to every bucket of the other side."""
    # Salt by row id so that duplicate rows spread across buckets. Sort first so that
    # a retried task assigns each row the same id.
    with_row_id = df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    return with_row_id.join(F.broadcast(bucket_counts), key, "left").select(
        *df.columns,
        F.expr(f"pmod(xxhash64(_row), coalesce({own}, 1)) AS {own}"),
        F.expr(f"explode(sequence(0, coalesce({other}, 1) - 1)) AS {other}"),
    )
