"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearcast import schemas
from nearcast.sources.tables import ParquetTable
from tests.compare import to_sorted_tuples

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def make_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples. Input timestamps are epoch microseconds."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples."""
    return to_sorted_tuples(df.selectExpr(*exprs or "*").toArrow())


def metres_between(a: tuple[float, float], b: tuple[float, float]) -> int:
    """Return the great-circle distance in whole metres, using a vector-angle formula independent of the library's."""
    u, v = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, a), map(math.radians, b))
    )
    return int(
        2
        * 6_371_000
        * math.atan2(math.dist(u, v), math.dist(u, [-coord for coord in v]))
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class FileFeed(ParquetTable):
    """A batch or streaming Parquet source that tests append to one file at a time."""

    def __init__(self, path: Path, schema: StructType, *rows: tuple):
        super().__init__(str(path), schema)
        path.mkdir()
        self._count = 0
        if rows:
            self.add(*rows)

    def add(self, *rows: tuple) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema), f"{self.path}/{self._count}.parquet"
        )
        self._count += len(rows)


class TopicFeed(FileFeed):
    def __init__(self, path: Path):
        super().__init__(path, schemas.TOPIC_RECORD_SCHEMA)

    def send(self, arrival_time: int, *messages: dict) -> None:
        """Append the messages in order, with `arrival_time` (epoch seconds) as their broker timestamp."""
        offset_values = enumerate(
            (json.dumps(message).encode() for message in messages), start=self._count
        )
        self.add(
            *[
                (None, value, "made.up", 0, offset, arrival_time * 10**6, 1)
                for offset, value in offset_values
            ]
        )


def make_ping(client_id: str, event_time: float, position: tuple[float, float]) -> dict:
    return dict(
        zip(schemas.CLIENT_PING_SCHEMA.names, (client_id, event_time, *position))
    )


def make_campaign_message(
    campaign_id: str, restaurant_id: str, start: int, end: int
) -> dict:
    """Build a campaign message with a placeholder owner and email address."""
    fields = (
        restaurant_id,
        campaign_id,
        "two for one",
        "owner",
        "owner@example.com",
        start,
        end,
        start,
    )
    return dict(zip(schemas.CAMPAIGN_MESSAGE_SCHEMA.names, fields))


def placed(campaign_id: int, position: tuple[float, float]) -> tuple:
    return campaign_id, f"campaign {campaign_id}", "text", None, None, *position
