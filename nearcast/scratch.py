"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nearcast.files import ManagedDirectory

_intermediate_dirs: ContextVar[list[ManagedDirectory]] = ContextVar("steps")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearcast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    return ManagedDirectory(spark, get_scratch_root(spark), f"nearcast-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table that is removed at application exit, and read it back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "scratch")
    scratch_dir.remove_at_exit()
    _intermediate_dirs.get([]).append(scratch_dir)
    return _copy_to_parquet(rows, scratch_dir, rows.sparkSession)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute()`, then remove the intermediate tables that it materialized."""
    intermediate_dirs: list[ManagedDirectory] = []
    token = _intermediate_dirs.set(intermediate_dirs)
    try:
        rows = compute()
    finally:
        _intermediate_dirs.reset(token)
    result = materialize(rows)
    for scratch_dir in intermediate_dirs:
        scratch_dir.remove()
    return result


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but remove the table when the block exits. Intended for long-running jobs."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "scratch")
    try:
        yield _copy_to_parquet(rows, scratch_dir, reader or rows.sparkSession)
    finally:
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors until the block exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _copy_to_parquet(
    rows: DataFrame, scratch_dir: ManagedDirectory, reader: SparkSession
) -> DataFrame:
    path = f"{scratch_dir.path}/rows"
    rows.write.parquet(path)
    return reader.read.schema(rows.schema.toDDL()).parquet(path)
