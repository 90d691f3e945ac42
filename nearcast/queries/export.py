"""The exported input dataset and per-run output locations used by the queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nearcast import schemas
from nearcast.plans.campaigns import decode_messages
from nearcast.plans.pings import decode_pings, to_fixes
from nearcast.scratch import create_scratch_dir
from nearcast.sources.replay import ReplaySource
from nearcast.sources.tables import ParquetTable, VersionedTable
from nearcast.sources.topics import FolderTopic
from nearcast.streaming.job import StreamJob

# Export timestamp (2024-05-20 00:00:00 UTC), used as the default `now` in every query.
EXPORTED_AT = 1_716_163_200


class ExportDataset:
    """Three archived topics and five tables, each stored as a Parquet file or directory of the same name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.ping_topic = FolderTopic(f"{data_dir}/ping_topic.parquet")
        self.campaign_topic = FolderTopic(f"{data_dir}/campaign_topic.parquet")
        self.subscription_topic = FolderTopic(f"{data_dir}/subscription_topic.parquet")
        self.line_feed = ParquetTable(
            f"{data_dir}/producer_lines.parquet", schemas.FEED_LINE_SCHEMA
        )
        self.campaign_table = ParquetTable(
            f"{data_dir}/marketing_companies.parquet", schemas.PLACED_CAMPAIGN_SCHEMA
        )
        self.subscriber_table = ParquetTable(
            f"{data_dir}/subscribers_restaurants.parquet", schemas.SUBSCRIBER_SCHEMA
        )
        self.feedback_table = ParquetTable(
            f"{data_dir}/subscribers_feedback.parquet", schemas.FEEDBACK_TABLE_SCHEMA
        )
        self.reply_table = ParquetTable(
            f"{data_dir}/feedback_replies.parquet", schemas.FEEDBACK_REPLY_SCHEMA
        )

    def pings(self) -> DataFrame:
        return decode_pings(self.ping_topic.read(self._spark))

    def fixes(self) -> DataFrame:
        return to_fixes(self.pings())

    def messages(self) -> DataFrame:
        return decode_messages(self.campaign_topic.read(self._spark))

    def campaigns(self) -> DataFrame:
        return self.campaign_table.read(self._spark)

    def subscribers(self) -> DataFrame:
        return self.subscriber_table.read(self._spark)

    def feedback(self) -> DataFrame:
        return self.feedback_table.read(self._spark)

    def replies(self) -> DataFrame:
        return self.reply_table.read(self._spark)


class RunOutputs:
    """A new scratch directory in the cluster's shared storage for one run's tables, topics and checkpoint."""

    def __init__(self, spark: SparkSession, label: str):
        self._root = create_scratch_dir(spark, label).path
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(
        self, name: str, write_options: Mapping[str, str] | None = None
    ) -> ParquetTable:
        return ParquetTable(self.path(name), write_options=write_options)

    def versioned_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.path(name))

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.path(name))


def run_replay(job: StreamJob, *sources: ReplaySource) -> None:
    """Simulate scheduled runs: for each replay batch, resume from the checkpoint, process available data and stop."""
    while any([source.advance() for source in sources]):
        job.drain()
    job.finish()
