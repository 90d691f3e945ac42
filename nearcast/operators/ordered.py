"""Running aggregates over groups of any size, up to the whole table.

A window function processes each group in a single task. These operators instead range-partition the
rows into equal-sized blocks, so a large group spans many blocks. Each block is scanned independently
and combined with one summary row that aggregates the preceding blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nearcast.operators.dedup import SortOrder
from nearcast.scratch import cached, materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add a block number that is non-decreasing in `order`.

    Range bounds are sampled, which takes an extra pass. The result is materialized so that
    all consumers see the same blocks.
    """
    with cached(rows):
        return materialize(
            rows.repartitionByRange(*order).withColumn(
                BLOCK_COLUMN, F.spark_partition_id()
            )
        )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the key's preceding rows; 0 for its first row."""
    return _before(
        rows,
        keys,
        order,
        value,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        output_col,
    )


def with_exclusive_prefix_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of `value` over the key's preceding rows; null for its first row."""
    return _before(rows, keys, order, value, F.max, F.greatest, output_col)


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return with_exclusive_prefix_sum(rows, keys, order, F.lit(1), output_col)


@contextmanager
def serial_numbers(rows: DataFrame, first: int = 0) -> Iterator[Column]:
    """Yield a column of consecutive ids for `rows` starting at `first`, in arbitrary order and without a shuffle.

    Select it directly from `rows` inside the `with` block, while the counted partitions are still cached.
    """
    with cached(rows):
        partition_sizes = dict(rows.groupBy(F.spark_partition_id()).count().collect())
        offsets = accumulate(
            (
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes, default=0))
            ),
            initial=first,
        )
        partition_offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})"
        )[F.spark_partition_id()]
        # The lower 33 bits of this id are the row index within the partition.
        yield partition_offset + F.monotonically_increasing_id() % 2**33


def _before(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    def preceding_window(
        partition_by: Sequence[str], order_by: SortOrder
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = assign_range_blocks(rows, [*keys, *order])
    block_prefixes = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            BLOCK_COLUMN,
            aggregate(F.col("_total"))
            .over(preceding_window(keys, [BLOCK_COLUMN]))
            .alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
        .select(
            BLOCK_COLUMN, F.struct(*keys, BLOCK_COLUMN).alias("_continued"), "_carried"
        )
    )
    prefix_value = F.when(
        F.struct(*keys, BLOCK_COLUMN) == F.col("_continued"), F.col("_carried")
    )
    # Only a block's first key can continue from an earlier block, so `block_prefixes` has at most one row per block.
    return (
        blocks.withColumn(
            output_col,
            aggregate(value).over(preceding_window([BLOCK_COLUMN, *keys], order)),
        )
        .join(F.broadcast(block_prefixes), BLOCK_COLUMN, "left")
        .select(
            *rows.columns, combine(F.col(output_col), prefix_value).alias(output_col)
        )
    )
