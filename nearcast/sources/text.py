"""Read plain text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.operators.ordered import with_row_index


class TextFeed:
    """A UTF-8 text file, or a directory of them ordered by file name."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        """Return `line_no` (zero-based) and `line_text` for each line. Large files are read in parallel."""
        # Spark assigns file splits to tasks in arbitrary order, but reads each split sequentially.
        sort_cols = {
            "file": F.col("_metadata.file_path"),
            "piece": F.col("_metadata.file_block_start"),
            "row": F.monotonically_increasing_id(),
        }
        lines = spark.read.text(self.path).withColumns(sort_cols)
        return with_row_index(lines, [], list(sort_cols), "line_no").select(
            "line_no", F.col("value").alias("line_text")
        )
