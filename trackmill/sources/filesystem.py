"""File operations that use the Hadoop FileSystem API to support any path Spark can write to."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of `path` in epoch milliseconds, or None if it is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches the glob `pattern`."""
    fs, glob_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory at `path` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
