"""File operations that the DataFrame API doesn't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that other processes can resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_atomically(
    spark: SparkSession, directory: str, name: str, content: str | bytes
) -> None:
    """Create a file atomically by renaming a temporary file. Raises FileExistsError if it already exists."""
    fs, target_path = _get_fs_and_path(spark, f"{directory}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{directory}/.{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{directory}/{name}")


class OwnedFolder:
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/duedesk-{uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
