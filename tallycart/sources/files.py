"""Helpers for small files on any Spark-accessible storage, using the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Return ``(parent directory name, base name)`` for each path matching the glob pattern."""
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    paths = (status.getPath() for status in fs.globStatus(glob_path) or [])
    return [(path.getParent().getName(), path.getName()) for path in paths]


def read_last_matching_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the text of the last matching file in name order, or ``None`` if none match."""
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(glob_path)
    if not matches:
        return None
    stream = fs.open(matches[len(matches) - 1].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_whole(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. ``path`` must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")
