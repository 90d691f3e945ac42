"""Tables stored as directories of Parquet files.

Each batch is written to a hidden staging directory and then renamed to `batch=<name>`. This makes writes
atomic and idempotent: replaying a committed batch after a failure is a no-op. It requires a file system
with atomic directory renames. Data written by earlier runs is never modified.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearcast import files
from nearcast.functions.times import DAY, second_of_day
from nearcast.operators.ordered import serial_numbers
from nearcast.scratch import cached
from nearcast.sources.base import Batch, Table

_BATCH_PREFIX = "batch="
_SLOTS_PER_DAY = 60
_MAX_RANGES = 32

# Write options for large, highly repetitive datasets. Files are capped before dictionary encoding falls
# back to plain encoding, and pages are large enough to hold many repeated sequences of values.
HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "50000000",
    "parquet.dictionary.page.size": str(8 * 2**20),
    "parquet.page.size": str(8 * 2**20),
    "parquet.page.row.count.limit": "250000",
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


class ParquetTable:
    """A Parquet file or directory that supports batch reads, streaming reads and appends.

    If `schema` is omitted, it is inferred from the files, which must already exist. `options` are passed
    to the reader and `write_options` to the writer.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self._options = {"recursiveFileLookup": "true", **(options or {})}
        self._write_options = write_options or {}

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, [self.path])

    def exists(self, spark: SparkSession) -> bool:
        return bool(files.list_names(spark, self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        schema = self.read(spark).schema if self.schema is None else self.schema
        return (
            spark.readStream.schema(schema).options(**self._options).parquet(self.path)
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        if files.exists(df.sparkSession, self._folder(batch)):
            return
        staging_dir = files.ManagedDirectory(df.sparkSession, self.path, "_writing")
        try:
            df.write.mode("append").options(**self._write_options).parquet(
                staging_dir.path
            )
            staging_dir.rename(self._folder(batch))
        except Exception:
            staging_dir.remove()
            raise
        self._committed(staging_dir)

    def batches(self, spark: SparkSession) -> list[Batch]:
        """Return the committed batches, sorted by ascending batch number."""
        names = [
            name
            for name in files.list_names(spark, self.path)
            if name.startswith(_BATCH_PREFIX)
        ]
        return sorted(
            (Batch.parse(name.removeprefix(_BATCH_PREFIX)) for name in names),
            key=lambda batch: batch.number,
        )

    def read_batches(self, spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
        if batches:
            return self._load(spark, [self._folder(batch) for batch in batches])
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return create_empty_df(spark, self.schema)

    def size_in_bytes(self, spark: SparkSession, batches: Sequence[Batch]) -> int:
        return sum(files.size_in_bytes(spark, self._folder(batch)) for batch in batches)

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch}"

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.load(paths, "parquet", self.schema, **self._options)

    def _committed(self, batch_dir: files.ManagedDirectory) -> None:
        """Post-commit hook, called with the directory of each new batch."""


class RollingTable(ParquetTable):
    """A table that retains the last `kept` batches written by this instance. Other batches are never removed."""

    def __init__(
        self, path: str, schema: StructType | str | None = None, kept: int = 3
    ):
        super().__init__(path, schema)
        self._kept = kept
        self._written: list[files.ManagedDirectory] = []

    def _committed(self, batch_dir: files.ManagedDirectory) -> None:
        self._written.append(batch_dir)
        if len(self._written) > self._kept:
            self._written.pop(0).remove()


class VersionedTable(RollingTable):
    """A table where every write is a full snapshot. Reads return the latest version.

    A few versions are retained so that one can be recomputed from its predecessor and in-flight reads
    have time to finish.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_batches(spark, self.batches(spark)[-1:])

    def read_before(self, spark: SparkSession, batch: Batch) -> DataFrame:
        """Read the latest version before `batch`, even when that batch is being replayed."""
        return self.read_batches(
            spark,
            [
                version
                for version in self.batches(spark)
                if version.number < batch.number
            ][-1:],
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        versions = self.batches(df.sparkSession)
        if versions and batch not in versions and batch.number <= versions[-1].number:
            raise ValueError(
                f"{self.path} is already at {versions[-1]}; it does not belong to the writer of {batch}"
            )
        super().write(df, batch)

    def replace(self, df: DataFrame) -> None:
        versions = self.batches(df.sparkSession)
        self.write(df, Batch.fresh(versions[-1].number + 1 if versions else 0))


class UpsertTable:
    """A merge-on-read table with one row per key, upserted by a single stream.

    `merge` reduces rows in the table's schema to one per key. It must be associative, giving the
    same result when applied incrementally. Each batch is first stored as a change set. Pending
    change sets are compacted into a new table version once they reach `merge_share` of its size or
    their count reaches `most_pending`, which avoids rewriting a large table for every small batch.
    Reads merge any changes that are still pending.
    """

    def __init__(
        self,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        merge_share: float = 0.25,
        most_pending: int = 100,
    ):
        self._versions = VersionedTable(f"{path}/versions")
        self._changes = RollingTable(f"{path}/changes", kept=2 * most_pending)
        self._merge = merge
        self._merge_share = merge_share
        self._most_pending = most_pending

    def read(self, spark: SparkSession) -> DataFrame:
        base_df = self._versions.read(spark)
        pending = self._pending(spark)
        return (
            self._merge(base_df.unionByName(self._changes.read_batches(spark, pending)))
            if pending
            else base_df
        )

    def unmerged_before(self, spark: SparkSession, batch: Batch) -> DataFrame | None:
        """Return the unmerged snapshot and changes before `batch`, if any, for callers that merge only a few keys."""
        for version in reversed(self._versions.batches(spark)):
            if version.number < batch.number:
                base_df = self._versions.read_batches(spark, [version])
                pending = [
                    change
                    for change in self._changes.batches(spark)
                    if version.number < change.number < batch.number
                ]
                return (
                    base_df.unionByName(self._changes.read_batches(spark, pending))
                    if pending
                    else base_df
                )
        return None

    def write(self, df: DataFrame, batch: Batch) -> None:
        spark = df.sparkSession
        latest = self._versions.batches(spark)[-1:]
        if not latest:
            self._versions.write(self._merge(df), batch)
            return
        if latest[0].writer != batch.writer:
            raise ValueError(
                f"{self._versions.path} was written from another checkpoint"
            )
        if batch.number <= latest[0].number:
            return
        self._changes.write(self._merge(df), batch)
        pending = self._pending(spark)
        size_ratio = self._changes.size_in_bytes(
            spark, pending
        ) / self._versions.size_in_bytes(spark, latest)
        if size_ratio >= self._merge_share or len(pending) >= self._most_pending:
            self._versions.write(self.read(spark), pending[-1])

    def _pending(self, spark: SparkSession) -> list[Batch]:
        last_compacted = self._versions.batches(spark)[-1].number
        return [
            batch
            for batch in self._changes.batches(spark)
            if batch.number > last_compacted
        ]


class NumberedTable:
    """A table wrapper that adds an auto-incrementing bigint `id` on write, like a database serial key."""

    def __init__(self, table: Table):
        self._table = table

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def exists(self, spark: SparkSession) -> bool:
        return self._table.exists(spark)

    def write(self, df: DataFrame, batch: Batch) -> None:
        spark = df.sparkSession
        max_id = (
            self.read(spark).agg(F.max("id")).first()[0] if self.exists(spark) else None
        )
        with serial_numbers(df, first=(max_id or 0) + 1) as new_id:
            self._table.write(df.select(new_id.alias("id"), "*"), batch)


class DatePartitionedTable:
    """A table partitioned by the date column `day`, with unique keys within each partition.

    Rows with existing keys are skipped, so a replayed or partially written batch is safe to retry.
    If the key determines a timestamp column `time` within that day, files are sorted by it and each
    batch scans only the time ranges that it touches.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str,
        day: str,
        keys: Sequence[str],
        time: str | None = None,
    ):
        self.path = path
        self._schema = schema
        self._day = day
        self._keys = list(keys)
        self._time = time

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self.path)

    def insert_missing(self, df: DataFrame) -> list[int]:
        """Insert rows with new keys and return all epoch days in `df`, which must already be deduplicated."""
        spark = df.sparkSession
        files.ensure_directory(spark, self.path)
        with cached(df):
            epoch_day = F.unix_date(self._day)
            slot = (
                second_of_day(self._time) * _SLOTS_PER_DAY / DAY
                if self._time
                else F.lit(0)
            )
            slot_masks = dict(
                df.groupBy(epoch_day)
                .agg(F.bit_or(F.pow(2, F.floor(slot)).cast("long")))
                .collect()
            )
            existing_df, sort_cols = self.read(spark).where(
                epoch_day.isin(list(slot_masks))
            ), [self._day]
            if self._time:
                existing_df, sort_cols = existing_df.where(
                    _build_slot_filter(self._time, slot_masks)
                ), [self._day, self._time]
            new_df = df.join(existing_df, self._keys, "left_anti").hint(
                "rebalance", self._day
            )
            new_df.sortWithinPartitions(*sort_cols).write.mode("append").partitionBy(
                self._day
            ).parquet(self.path)
        return list(slot_masks)


def _build_slot_filter(time_col: str, slot_masks: Mapping[int, int]) -> Column:
    """Build a few time-range predicates covering the per-day slot bitmasks, for Parquet predicate pushdown."""
    used_slots = sorted(
        day * _SLOTS_PER_DAY + slot
        for day, mask in slot_masks.items()
        for slot in range(_SLOTS_PER_DAY)
        if mask >> slot & 1
    )
    widest_gaps = sorted(pairwise(used_slots), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(
        [*used_slots[:1], *chain.from_iterable(widest_gaps), *used_slots[-1:]]
    )
    slot_seconds = DAY // _SLOTS_PER_DAY
    range_predicates = [
        f"{time_col} >= timestamp_seconds({first * slot_seconds}) AND {time_col} < timestamp_seconds({(last + 1) * slot_seconds})"
        for first, last in batched(bounds, 2)
    ]
    return F.expr(" OR ".join(["false", *range_predicates]))
