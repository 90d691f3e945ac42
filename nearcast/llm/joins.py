"""Broadcast join hints based on a row count threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small enough; otherwise its join shuffles."""
    return (
        F.broadcast(df)
        if is_broadcastable(df.count() if row_count is None else row_count)
        else df
    )
