"""Deterministic deduplication and top-N selection per key.

These operators reduce each input partition before the shuffle, so even a heavily skewed key sends
only a few rows per partition to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, *aggs: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any `aggs` over its group. Null keys compare equal."""
    return _select_row_per_key(F.min_by, df, keys, order, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, *aggs: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any `aggs` over its group. Null keys compare equal."""
    return _select_row_per_key(F.max_by, df, keys, order, aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def _select_row_per_key(
    select_fn: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggs: Sequence[Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    grouped = df.groupBy(*keys).agg(
        select_fn(non_key_struct, F.struct(*order)).alias("_chosen"), *aggs
    )
    agg_cols = grouped.columns[len(keys) + 1 :]
    row_cols = [
        name if name in keys else f"_chosen.{name}"
        for name in df.columns
        if name not in agg_cols
    ]
    return grouped.select(*row_cols, *agg_cols)
