"""Source and sink interfaces."""

from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Batch(NamedTuple):
    """Idempotency key for a write, used by sinks to detect replayed batches.

    A stream keeps its `writer` ID across restarts and increments `number`; a new checkpoint gets a new writer ID.
    """

    writer: str
    number: int

    @classmethod
    def fresh(cls, number: int = 0) -> "Batch":
        """Create a batch with a unique writer ID."""
        return cls(uuid4().hex, number)

    @classmethod
    def parse(cls, name: str) -> "Batch":
        writer, _, number = name.rpartition("_")
        return cls(writer, int(number))

    def __str__(self) -> str:
        return f"{self.writer}_{self.number:010d}"


class Source(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the source's current contents as a batch DataFrame."""


class StreamSource(Source, Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the source as a streaming DataFrame."""


class Sink(Protocol):
    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write `df`, unless this batch has already been written."""


class Table(Source, Sink, Protocol):
    """A sink whose rows can be read back."""

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists and can be read."""
