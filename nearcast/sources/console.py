"""Console output for inspecting DataFrames."""

from pyspark.sql import DataFrame

from nearcast.sources.base import Batch


def preview(df: DataFrame, num_rows: int = 10) -> None:
    """Print `num_rows` arbitrary rows, scanning only as much input as needed."""
    df.show(num_rows)


class Console:
    """A sink that prints the first `rows_shown` rows of every batch without truncating values."""

    def __init__(self, rows_shown: int = 20):
        self._rows_shown = rows_shown

    def write(self, df: DataFrame, batch: Batch) -> None:
        print(f"Batch {batch.number}")
        df.show(self._rows_shown, truncate=False)
