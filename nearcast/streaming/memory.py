"""Cross-batch state kept in small tables in the checkpoint directory instead of Spark's state store.

A state store ingests every key in a batch before the watermark evicts any, so it would hold an entire
backlog. Here each batch is reduced by a regular query with adaptive execution, and only state that is
still needed is stored. Each batch reads the version written by the previous one, so replays are safe.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.functions.times import MIN_EPOCH_SECONDS
from nearcast.operators.dedup import first_per_key
from nearcast.plans.pings import LATENESS_SECONDS, PING_KEY
from nearcast.schemas import ARRIVAL_ORDER
from nearcast.scratch import cached
from nearcast.sources.base import Batch
from nearcast.sources.tables import UpsertTable, VersionedTable


class StreamClock:
    """Tracks a stream's maximum event time in epoch seconds. The initial value precedes year 1."""

    def __init__(self, checkpoint: str):
        self._readings = VersionedTable(f"{checkpoint}/clock", "id bigint")

    def read(self, spark: SparkSession) -> int:
        return _read_clock_value(self._readings.read(spark))

    def advance(
        self, df: DataFrame, time_col: Column | str, batch: Batch
    ) -> tuple[int, int]:
        """Advance the clock to the batch's maximum `time_col`, if later, and return its old and new values."""
        spark = df.sparkSession
        clock_before = _read_clock_value(self._readings.read_before(spark, batch))
        clock_after = df.agg(
            F.greatest(F.max(F.unix_seconds(time_col)), F.lit(clock_before))
        ).first()[0]
        self._readings.write(
            spark.range(clock_after, clock_after + 1, numPartitions=1), batch
        )
        return clock_before, clock_after


def _read_clock_value(snapshot: DataFrame) -> int:
    return max((row.id for row in snapshot.collect()), default=MIN_EPOCH_SECONDS - 1)


class DelayBuffer:
    """Buffers rows until `clock` reaches their `due` time, in epoch seconds.

    Each batch writes only its own rows that are not yet due, sorted by `due`, and reads only the time
    range the clock just advanced over. Released rows are purged at the table's next compaction.
    """

    def __init__(self, checkpoint: str):
        self.clock = StreamClock(checkpoint)
        self._path = f"{checkpoint}/waiting"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows that are not yet due."""
        now = self.clock.read(spark)
        return self._table(now).read(spark).where(F.col("due") > now)

    def exchange(
        self, new_rows: DataFrame, clock_before: int, clock_after: int, batch: Batch
    ) -> DataFrame:
        """Buffer `new_rows` and return all rows released by advancing from `clock_before` to `clock_after`."""
        table = self._table(clock_after)
        table.write(new_rows, batch)
        buffered = table.unmerged_before(new_rows.sparkSession, batch)
        candidates = (
            new_rows
            if buffered is None
            else new_rows.unionByName(buffered.where(F.col("due") > clock_before))
        )
        return candidates.where(F.col("due") <= clock_after)

    def _table(self, now: int) -> UpsertTable:
        def filter_pending(df: DataFrame) -> DataFrame:
            return (
                df.where(F.col("due") > now)
                .hint("rebalance")
                .sortWithinPartitions("due")
            )

        return UpsertTable(self._path, filter_pending)


class PingDeduplicator:
    """Deduplicates pings by client and second, and drops those `lateness` seconds or more behind an earlier batch.

    A ping advances the clock at most to its arrival time, so a device with a fast clock cannot make other
    pings late. Entries in `keys` are evicted once they would be late. A null ping time is never late.
    """

    def __init__(self, checkpoint: str, lateness: int = LATENESS_SECONDS):
        self.keys = VersionedTable(
            f"{checkpoint}/recent", "ping_time timestamp, client_id string"
        )
        self._clock = StreamClock(checkpoint)
        self._lateness = lateness

    @contextmanager
    def first_arrivals(self, pings: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the batch's pings without duplicates or late rows. Use the result only inside the context."""
        capped_time = F.when(
            F.col("ping_time").isNotNull(), F.least("ping_time", "msg_timestamp")
        )
        with cached(first_per_key(pings, PING_KEY, ARRIVAL_ORDER)) as unique_pings:
            clock_before, clock_after = self._clock.advance(
                unique_pings, capped_time, batch
            )
            seen_keys = self.keys.read_before(pings.sparkSession, batch)
            join_condition = [
                unique_pings[name].eqNullSafe(seen_keys[name]) for name in PING_KEY
            ]
            new_pings = unique_pings.where(self._is_in_time(clock_before)).join(
                seen_keys, join_condition, "left_anti"
            )
            unexpired_keys = seen_keys.union(new_pings.select(*PING_KEY)).where(
                self._is_in_time(clock_after)
            )
            self.keys.write(unexpired_keys.hint("rebalance"), batch)
            yield new_pings

    def _is_in_time(self, max_event_time: int) -> Column:
        return F.expr(
            f"ping_time IS NULL OR unix_seconds(ping_time) > {max_event_time - self._lateness}"
        )
