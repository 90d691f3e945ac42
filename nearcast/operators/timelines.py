"""Operators on timelines: time series with at most one row per key and whole second.

A key has at most 86,400 rows a day, regardless of its raw record count. Windows over a history are
therefore partitioned by key and UTC day, and only the rows needed across a day boundary are
processed with the key's other days.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.times import DAY, epoch_day, second_of_day, seconds_between
from nearcast.scratch import materialize


def with_previous(
    df: DataFrame, key: str, time_col: str, lag_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `time_col` and `lag_cols` from the key's preceding row; null for its first row.

    Also adds the epoch `day`. Downstream steps that group by key and day need no further shuffle.
    """
    lag_struct = F.struct(time_col, *lag_cols)
    with_day = df.withColumn("day", epoch_day(time_col))
    # Temporarily copy each day's last row into the key's next non-empty day, so that lag works across days.
    carryover_rows = (
        with_day.groupBy(key, "day")
        .agg(*[F.max_by(name, time_col).alias(name) for name in (time_col, *lag_cols)])
        .withColumns(
            {
                "day": F.lead("day").over(Window.partitionBy(key).orderBy("day")),
                "_guest": F.lit(True),
            }
        )
        .where("day IS NOT NULL")
    )
    return (
        with_day.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(
            "previous",
            F.lag(lag_struct).over(Window.partitionBy(key, "day").orderBy(time_col)),
        )
        .where("_guest IS NULL")
        .drop("_guest")
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Forward as-of join: add the time of the key's earliest event at or after each probe's `time_col`.

    Either side may contain duplicates. Probes and events are unioned into one timeline to avoid a range join.
    """
    combined = events.select(
        key, time_col, F.col(time_col).alias("_event"), F.lit(False).alias("_probed")
    ).union(probes.select(key, time_col, F.lit(None), F.lit(True)))
    day_window_desc = Window.partitionBy(key, "_day").orderBy(F.desc(time_col))
    # Only a day's first event can match a probe from another day, so the other event rows are dropped.
    timeline = materialize(
        combined.dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.max("_event").alias("_event"), F.max("_probed").alias("_probed"))
        .withColumn("_day", epoch_day(time_col))
        .withColumns(
            {
                "_same_day": F.min("_event").over(day_window_desc),
                "_before": F.lead(time_col).over(day_window_desc),
            }
        )
        .where(F.col("_probed") | F.col("_before").isNull())
        .select(key, time_col, "_day", "_probed", "_same_day")
    )
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_day_events = (
        timeline.groupBy(key, "_day")
        .agg(F.min("_same_day").alias("_first"))
        .select(key, "_day", F.min("_first").over(later_days_window).alias("_later"))
    )
    matches = (
        timeline.where("_probed")
        .join(later_day_events, [key, "_day"])
        .select(key, time_col, F.coalesce("_same_day", "_later").alias(output_col))
        .where(F.col(output_col).isNotNull())
    )
    # Force a sort-merge join: there is about one match per probe, but they compress so well that Spark might broadcast them.
    return probes.join(matches.hint("merge"), [key, time_col], "left")


def session_partition_key(
    day: Column, start: Column | str, end: Column | str, max_gap: int
) -> Column:
    """Return a session's partition key: its day, or null if it could continue across midnight within `max_gap` seconds."""
    return F.when(
        (second_of_day(start) >= max_gap) & (second_of_day(end) < DAY - max_gap), day
    )


def throttle_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, min_interval: int
) -> DataFrame:
    """Keep each key's first row, then every row at least `min_interval` seconds after the last one kept.

    A row after a gap that long starts a session and is kept, and the rows too soon after it are dropped.
    Window functions handle these cases. Only the rest of a long session depends on earlier decisions; a
    vectorized scan advances all sessions in an Arrow batch from one kept row to the next. Intended for
    streaming micro-batches, where a key has at most one row per second of the batch.
    """

    def throttle_batches(batches):
        last_kept_elapsed = np.zeros(1, np.int64)
        for batch in batches:
            # Prepend the last kept row as a session start to carry state across batches.
            elapsed = np.concatenate([last_kept_elapsed, batch["_elapsed"].to_numpy()])
            keep_mask = np.concatenate([[True], elapsed[1:] == 0, [True]])
            cumulative_time = np.cumsum(
                np.where(keep_mask[:-1], min_interval, np.diff(elapsed, prepend=0))
            )
            frontier = np.flatnonzero(keep_mask[:-1])
            while len(frontier):
                frontier = np.maximum(
                    np.searchsorted(
                        cumulative_time, cumulative_time[frontier] + min_interval
                    ),
                    frontier + 1,
                )
                frontier = frontier[~keep_mask[frontier]]
                keep_mask[frontier] = True
            last_kept_elapsed = elapsed[keep_mask[:-1]][-1:]
            yield batch.drop_columns("_elapsed").filter(pa.array(keep_mask[1:-1]))

    key_window = Window.partitionBy(*keys).orderBy(time_col)
    is_session_start = F.coalesce(
        seconds_between(F.lag(time_col).over(key_window), time_col) >= min_interval,
        F.lit(True),
    )
    return (
        df.withColumn("_opened", F.when(is_session_start, F.col(time_col)))
        .withColumn(
            "_elapsed", seconds_between(F.max("_opened").over(key_window), time_col)
        )
        .where(f"_elapsed = 0 OR _elapsed >= {min_interval}")
        .drop("_opened")
        .sortWithinPartitions(*keys, time_col)
        .mapInArrow(throttle_batches, df.schema)
    )


def sessionize_for_scan(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    also_breaks: Column,
    min_seconds: int,
) -> DataFrame:
    """Partition and sort rows for a sequential scan that resets its state wherever `restart` is true.

    A session ends at a gap longer than `max_gap`, or where `also_breaks` is true; that condition may
    reference the `previous` struct. Each session is sorted by time within a single partition. Sessions
    known to be shorter than `min_seconds` are dropped.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    previous = F.lag(F.struct(*[name for name in df.columns if name not in keys])).over(
        day_window
    )
    is_session_break = F.coalesce(
        (seconds_between(f"previous.{time_col}", time_col) > max_gap) | also_breaks,
        F.lit(False),
    )
    session_window = Window.partitionBy(*keys, "_day", "_stretch")
    start = F.min(time_col).over(session_window)
    end = F.max(time_col).over(session_window)
    gap = seconds_between(
        F.lag(time_col).over(Window.partitionBy(*keys, "_lane").orderBy(time_col)),
        time_col,
    )
    return (
        df.withColumn("_day", epoch_day(time_col))
        .withColumn("previous", previous)
        .withColumn("restart", is_session_break)
        .withColumn("_stretch", F.count_if("restart").over(day_window))
        .withColumns(
            {
                "_lane": session_partition_key(F.col("_day"), start, end, max_gap),
                "_length": seconds_between(start, end),
            }
        )
        .where(F.col("_lane").isNull() | (F.col("_length") >= min_seconds))
        .withColumn(
            "restart", F.col("restart") | F.coalesce(gap > max_gap, F.lit(True))
        )
        .sortWithinPartitions(*keys, "_lane", time_col)
        .select(*df.columns, "restart")
    )
