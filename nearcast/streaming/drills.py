"""Fault injection for verifying that a job's sinks stay consistent after an outage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from nearcast.sources.base import Batch, Sink
from nearcast.streaming.job import StreamJob


class FailOnceSink:
    """Sink wrapper that fails once, on the first non-empty batch."""

    def __init__(self, sink: Sink):
        self._sink = sink
        self.struck = False

    def write(self, df: DataFrame, batch: Batch) -> None:
        if not self.struck and not df.isEmpty():
            self.struck = True
            raise ConnectionError(f"rehearsed outage in batch {batch.number}")
        self._sink.write(df, batch)

    def drain_through(self, job: StreamJob) -> None:
        """Drain the job, restarting it after the injected failure. Any other failure is re-raised."""
        already_failed = self.struck
        try:
            job.drain()
        except StreamingQueryException:
            if already_failed or not self.struck:
                raise
            job.drain()
