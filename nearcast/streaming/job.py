"""Lifecycle management for a job's streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearcast import files
from nearcast.scratch import materialized
from nearcast.sources.base import Batch

_FINAL_BATCH_ID = 9_999_999_999

# Keep state on executor disks so that a backlog cannot exhaust the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stage:
    """A streaming query, defined by its DataFrame (`rows`) and micro-batch handler (`handle`).

    Spark runs a `stateful` query without adaptive execution or batch size statistics. Its batches
    are therefore materialized first, so `handle` receives a regular table that it can join, read
    twice or ignore. At the end of the input, `close` flushes the stage's buffered rows under the
    batch passed to it.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, Batch], None]
    stateful: bool = False
    output_mode: str = "append"
    close: Callable[[Batch], None] | None = None
    settings: Mapping[str, str] = field(default_factory=dict)


class StreamJob:
    """A group of streaming queries, ordered upstream first, that share a checkpoint root directory."""

    def __init__(self, checkpoint: str, *stages: Stage):
        self.checkpoint = checkpoint
        self._stages = stages
        self._spark: SparkSession = stages[0].rows.sparkSession
        self._finished = f"{checkpoint}/finished"

    def drain(self) -> list[StreamingQuery]:
        """Process all available input and stop, even on failure. The next run resumes from the checkpoint."""
        queries = []
        for stage in self._stages:
            with self._started(stage, availableNow=True) as query:
                query.awaitTermination()
            queries.append(query)
        return queries

    @contextmanager
    def running(self, interval: str = "0 seconds") -> Iterator[list[StreamingQuery]]:
        """Process input as it arrives, at most one batch per `interval`, until the context exits."""
        with ExitStack() as stack:
            yield [
                stack.enter_context(self._started(stage, processingTime=interval))
                for stage in self._stages
            ]

    def run_forever(self, interval: str = "0 seconds") -> None:
        """Run until interrupted. If one query fails or is stopped, all are stopped."""
        with self.running(interval) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                pass

    def finish(self) -> None:
        """Mark the end of the input and flush buffered rows. Call this after the final `drain`.

        Safe to retry after a failure, but the job cannot accept more input afterwards.
        """
        if not self.is_finished():
            files.ensure_directory(
                self._spark, f"{self._finished}/{Batch.fresh(_FINAL_BATCH_ID)}"
            )
        final_batch = Batch.parse(files.list_names(self._spark, self._finished)[0])
        for stage in self._stages:
            if stage.close and files.list_names(
                self._spark, f"{self._folder(stage)}/commits"
            ):
                stage.close(final_batch)

    def is_finished(self) -> bool:
        return bool(files.list_names(self._spark, self._finished))

    def _folder(self, stage: Stage) -> str:
        return f"{self.checkpoint}/{stage.name}"

    @contextmanager
    def _started(self, stage: Stage, **trigger) -> Iterator[StreamingQuery]:
        if self.is_finished():
            raise RuntimeError(
                f"the job at {self.checkpoint} was finished; resuming it would repeat rows"
            )
        writer = stage.rows.writeStream.outputMode(stage.output_mode).trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self._handle(stage, batch_df, batch_id)
        )
        # State partitions are never coalesced, so use the cluster's parallelism instead of Spark's default of 200.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self._spark.sparkContext.defaultParallelism
            )
        }
        with _temporary_defaults(
            self._spark,
            {**shuffle_settings, **_ROCKSDB_STATE_SETTINGS, **stage.settings},
        ):
            query = writer.start(checkpointLocation=self._folder(stage))
        try:
            yield query
        finally:
            query.stop()

    def _handle(self, stage: Stage, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            self._spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if not stage.stateful:
            stage.handle(batch_df, batch)
            return
        with materialized(batch_df, reader=self._spark) as materialized_df:
            # Skip batches that only advance the watermark; the first or final batch creates the outputs.
            if (batch_id == 0 and not stage.close) or not materialized_df.isEmpty():
                stage.handle(materialized_df, batch)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
