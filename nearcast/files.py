"""File utilities that work on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the directory entries visible to Spark, or return an empty list if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


class ManagedDirectory:
    """A new, uniquely named directory. The library only ever moves or deletes these and their contents."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        ensure_directory(spark, self.path)

    def rename(self, target: str) -> None:
        self._move(self.path, target)
        self.path = target

    def move_entry(self, name: str, new_name: str) -> None:
        self._move(f"{self.path}/{name}", f"{self.path}/{new_name}")

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def _move(self, source: str, target: str) -> None:
        fs, source_path = _get_fs_and_path(self._spark, source)
        _, target_path = _get_fs_and_path(self._spark, target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot rename {source} to {target}")
