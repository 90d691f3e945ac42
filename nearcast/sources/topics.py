"""Kafka topic source and sink, plus a Parquet-backed substitute.

Both are read with `TOPIC_RECORD_SCHEMA`. Writes require `msg_key` and `msg_value` columns. If a unique
bigint `sequence` column is also present, records with the same key are published in sequence order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.operators.ordered import serial_numbers
from nearcast.schemas import SEQUENCE_COLUMN, TOPIC_RECORD_SCHEMA
from nearcast.sources.base import Batch
from nearcast.sources.tables import ParquetTable

# Maps Kafka source column names to the names used in this project.
_KAFKA_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "msg_timestamp_type",
}
_LOG_APPEND_TIME = 1

_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


def build_sasl_options(
    username: str,
    password: str,
    mechanism: str = "SCRAM-SHA-512",
    protocol: str = "SASL_SSL",
    ca_file: str | None = None,
) -> dict[str, str]:
    """Build Kafka options for SASL password authentication. `ca_file` must be a PEM file on every executor."""

    def quote(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    jaas_config = f"{_LOGIN_MODULES[mechanism]} required username={quote(username)} password={quote(password)};"
    options = {
        "security.protocol": protocol,
        "sasl.mechanism": mechanism,
        "sasl.jaas.config": jaas_config,
    }
    if ca_file:
        options |= {"ssl.truststore.type": "PEM", "ssl.truststore.location": ca_file}
    return {f"kafka.{name}": value for name, value in options.items()}


class KafkaTopic:
    """Kafka topic source and sink. `options` (security, offsets, batch size) are passed to Spark's connector.

    Delivery is at least once: the connector is not transactional, so a task that fails while
    publishing resends its records on retry.
    """

    def __init__(
        self,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records from the earliest offset to the latest."""
        return self._records(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. The first run starts at the latest offset unless `startingOffsets` is set."""
        return self._records(spark.readStream)

    def write(self, df: DataFrame, batch: Batch) -> None:
        if SEQUENCE_COLUMN in df.columns:
            # Kafka only preserves order per producer, so a single task must send all records for a key.
            null_key_salt = F.when(F.col("msg_key").isNull(), F.col(SEQUENCE_COLUMN))
            df = df.repartition("msg_key", null_key_salt).sortWithinPartitions(
                SEQUENCE_COLUMN
            )
        records = df.select(
            F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
        ).toDF("key", "value")
        records.write.save(
            format="kafka", mode="append", topic=self._topic, **self._options
        )

    def _records(self, reader) -> DataFrame:
        records = reader.load(format="kafka", subscribe=self._topic, **self._options)
        return records.select(
            *[
                F.col(source).alias(target)
                for source, target in _KAFKA_COLUMN_MAPPING.items()
            ]
        )


class FolderTopic(ParquetTable):
    """Parquet-backed topic, used as a Kafka archive or as a substitute that writes each batch exactly once."""

    def __init__(
        self, path: str, partitions: int = 8, options: Mapping[str, str] | None = None
    ):
        super().__init__(path, TOPIC_RECORD_SCHEMA, options)
        self._partitions = partitions

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Publish without a shuffle. Each record's offset is its sequence number plus the topic's end offset."""
        if SEQUENCE_COLUMN not in df.columns:
            with serial_numbers(df) as sequence_number:
                self.write(df.withColumn(SEQUENCE_COLUMN, sequence_number), batch)
            return
        key = F.col("msg_key").cast("binary")
        partition_hash = F.when(key.isNull(), F.xxhash64(SEQUENCE_COLUMN)).otherwise(
            F.xxhash64(key)
        )
        records = df.select(
            key.alias("msg_key"),
            F.col("msg_value").cast("binary"),
            F.lit(self.path.rpartition("/")[2]).alias("topic"),
            F.pmod(partition_hash, F.lit(self._partitions))
            .cast("int")
            .alias("msg_partition"),
            (F.col(SEQUENCE_COLUMN) + self._end_offset(df.sparkSession)).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(_LOG_APPEND_TIME).alias("msg_timestamp_type"),
        )
        super().write(records, batch)

    def _end_offset(self, spark: SparkSession) -> int:
        """Return the maximum offset plus one. The maximum is always in some writer's last non-empty batch."""
        last_offsets: dict[str, int | None] = {}
        for batch in reversed(self.batches(spark)):
            if last_offsets.get(batch.writer) is None:
                last_offsets[batch.writer] = (
                    self.read_batches(spark, [batch])
                    .agg(F.max("msg_offset"))
                    .first()[0]
                )
        return max(
            (offset + 1 for offset in last_offsets.values() if offset is not None),
            default=0,
        )
