"""Stateful streaming helpers built on Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TIME_COLUMN = "event_time"


def with_event_time(df: DataFrame, time_col: str, lateness: int) -> DataFrame:
    """Add `event_time`, a copy of `time_col` with a watermark delay of `lateness` seconds.

    The watermark starts at the Unix epoch and would drop earlier rows even in the first batch, so their time is
    clamped to just after it. `time_col` must be reliable: one faulty clock would make all other rows late.
    """
    event_time = F.expr(f"greatest({time_col}, timestamp_seconds(1))")
    return df.withColumn(EVENT_TIME_COLUMN, event_time).withWatermark(
        EVENT_TIME_COLUMN, f"{lateness} seconds"
    )


def first_seen(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit the first row per key by `order_by`, once. Requires update mode; watermarked keys eventually expire.

    `dropDuplicates` keeps an arbitrary row and shuffles every duplicate to one task. An aggregation
    controls which row is kept and pre-aggregates before the shuffle. It re-emits a key whenever a
    duplicate arrives, so keys seen with more than one batch timestamp are filtered out.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row_aggs = (
        [F.min(F.struct(*dict.fromkeys([*order_by, *value_cols]))).alias("_first")]
        if value_cols
        else []
    )
    return (
        df.withColumn("_clock", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_clock") == F.max("_clock")).alias("_new"), *first_row_aggs)
        .where("_new")
        .select(*[name if name in keys else f"_first.{name}" for name in df.columns])
    )


def read_state(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """Read a query's state store as `key` and `value` rows. Operators are numbered from last to first."""
    return spark.read.load(checkpoint, "statestore", operatorId=operator)
