"""Replay an archived topic or table to a streaming job in its original arrival order."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast import files
from nearcast.scratch import create_scratch_dir
from nearcast.sources.tables import ParquetTable

_INSTALMENT_COLUMN = "instalment"
_MIN_ROWS_PER_FILE = 10_000
# Number of equal-width histogram buckets over the position range. Instalments split on bucket boundaries.
_NUM_POSITION_BUCKETS = 16_384


class ReplaySource:
    """A streaming source that replays `df` unchanged, in `instalments` chunks of roughly equal size.

    `position` is a SQL expression for a non-null integer that increases with arrival order; it defaults to
    the broker timestamp. Rows with the same position are released together. Chunk boundaries depend only
    on the data, not on the cluster. The archive is copied in one pass, without a shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        instalments: int,
        position: str = "unix_micros(msg_timestamp)",
    ):
        spark = df.sparkSession
        row_count, min_pos, max_pos = df.selectExpr(
            "count(*)", f"min({position})", f"max({position})"
        ).first()
        parallelism = spark.sparkContext.defaultParallelism

        self._folder = create_scratch_dir(spark, "replay")
        self._folder.remove_at_exit()
        pending_path = f"{self._folder.path}/waiting"
        # Aim for one file per core in each instalment so that decoding runs in parallel.
        options = {
            "maxRecordsPerFile": max(
                math.ceil(row_count / instalments / parallelism), _MIN_ROWS_PER_FILE
            )
        }
        if row_count and instalments > 1:
            bucket_expr = f"floor((double({position}) - {min_pos}D) / {(max_pos - min_pos) // _NUM_POSITION_BUCKETS + 1})"
            _assign_instalments(df, bucket_expr, instalments).write.options(
                **options
            ).partitionBy(_INSTALMENT_COLUMN).parquet(pending_path)
        else:
            df.write.options(**options).parquet(
                f"{pending_path}/{_INSTALMENT_COLUMN}=0"
            )
        self._waiting = sorted(
            files.list_names(spark, pending_path),
            key=lambda name: int(name.partition("=")[2]),
        )
        self._arrived = ParquetTable(f"{self._folder.path}/arrived", df.schema)
        files.ensure_directory(spark, self._arrived.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._arrived.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._arrived.stream(spark)

    def advance(self) -> bool:
        """Release the next instalment to the stream. Return False if none remain."""
        if not self._waiting:
            return False
        name = self._waiting.pop(0)
        self._folder.move_entry(f"waiting/{name}", f"arrived/{name}")
        return True


def _assign_instalments(df: DataFrame, bucket_expr: str, instalments: int) -> DataFrame:
    histogram = (
        df.groupBy(F.expr(bucket_expr).alias("step")).count().toArrow().sort_by("step")
    )
    cum_counts = np.cumsum(histogram["count"].to_numpy())
    bounds = histogram["step"].to_numpy()[
        np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(1, instalments) / instalments
        )
    ]
    when_clauses = " ".join(
        f"WHEN {bucket_expr} <= {bound} THEN {index}"
        for index, bound in enumerate(bounds)
    )
    return df.withColumn(
        _INSTALMENT_COLUMN, F.expr(f"CASE {when_clauses} ELSE {len(bounds)} END")
    )
