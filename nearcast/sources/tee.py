"""Fan out writes to multiple sinks."""

from pyspark.sql import DataFrame

from nearcast.scratch import cached
from nearcast.sources.base import Batch, Sink


class TeeSink:
    """Writes the same DataFrame to each sink in order, for example to a table and then to the console."""

    def __init__(self, *sinks: Sink):
        self._sinks = sinks

    def write(self, df: DataFrame, batch: Batch) -> None:
        with cached(df):
            for sink in self._sinks:
                sink.write(df, batch)
