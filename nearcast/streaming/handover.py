"""Staging table linking two streaming queries whose stateful operators Spark cannot chain in one query."""

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearcast import files
from nearcast.sources.base import Batch
from nearcast.sources.tables import ParquetTable


class StagingTable(ParquetTable):
    """Table written by one query and streamed by the next. Batches written in this run are deleted once consumed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(path, schema)
        files.ensure_directory(spark, path)
        self._fresh: deque[files.ManagedDirectory] = deque()
        self._read_by: deque[tuple[int, files.ManagedDirectory]] = deque()

    def deliver_to(
        self, batch_handler: Callable[[DataFrame, Batch], None]
    ) -> Callable[[DataFrame, Batch], None]:
        """Wrap the downstream query's `batch_handler` to delete consumed batches before each call."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            # Data staged so far is read no later than the next batch, which commits before any later batch starts.
            while self._fresh:
                self._read_by.append((batch.number + 1, self._fresh.popleft()))
            while self._read_by and self._read_by[0][0] < batch.number:
                self._read_by.popleft()[1].remove()
            batch_handler(batch_df, batch)

        return process_batch

    def _committed(self, batch_dir: files.ManagedDirectory) -> None:
        self._fresh.append(batch_dir)
