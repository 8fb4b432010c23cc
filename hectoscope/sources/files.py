"""File operations through the Hadoop FileSystem API, on HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in milliseconds since the epoch."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an ASCII file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readLine()


class OwnedFolder:
    """A randomly named folder under ``parent``, managed by the library.

    The library deletes only these folders, and only through the instance that created them, so a
    path supplied by a caller, a setting or the data can never be deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def hand_over(self, child: str, destination: str) -> None:
        """Move ``child`` from this folder to ``destination``, which must not exist yet."""
        fs, destination_path = _resolve_path(self._spark, destination)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(
            _resolve_path(self._spark, f"{self.path}/{child}")[1], destination_path
        ):
            raise OSError(f"could not move {self.path}/{child} to {destination}")

    def announce(self, marker: str) -> bool:
        """Atomically create the file ``marker`` containing this folder's name.

        Returns ``False`` if the marker already points to another folder.
        """
        fs, temp_path = _resolve_path(self._spark, f"{self.path}/_marker")
        with closing(fs.create(temp_path)) as stream:
            stream.writeBytes(self.name)
        marker_path = _resolve_path(self._spark, marker)[1]
        fs.mkdirs(marker_path.getParent())
        # Unlike FileSystem.rename, FileContext.rename never overwrites by default.
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        no_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        try:
            context.rename(
                fs.makeQualified(temp_path), fs.makeQualified(marker_path), no_options
            )
        except Py4JJavaError:
            if not fs.exists(marker_path):
                raise
        return read_line(self._spark, marker) == self.name

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Register the folder for deletion when the Spark application's process exits."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
