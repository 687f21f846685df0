"""Helpers for small metadata files, using the Hadoop API to support any cluster file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

PARQUET_CODEC = "zstd"

_HDFS_SCHEMES = ("hdfs", "viewfs", "webhdfs", "swebhdfs")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def is_partitioned(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Hive-style ``column=value`` partitions."""
    fs, pattern = _resolve_path(spark, f"{folder}/*=*")
    return fs.isDirectory(pattern.getParent()) and len(fs.globStatus(pattern)) > 0


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = _without_checksums(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = _without_checksums(fs).create(hadoop_path)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def create_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file atomically. Return False if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with _sibling_temp_file(spark, path, text) as temp_file:
        # A POSIX rename overwrites, so two writers could both succeed. A hard link fails if the
        # target exists. Fall back to rename on mounts that do not support hard links.
        if _scheme(fs) == "file":
            with suppress(OSError):
                os.link(*_local_paths(fs, temp_file, hadoop_path))
                return True
        return not fs.exists(hadoop_path) and fs.rename(temp_file, hadoop_path)


def replace_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small file atomically, so readers never see partial content."""
    fs, hadoop_path = _resolve_path(spark, path)
    if _scheme(fs) not in ("file", *_HDFS_SCHEMES):
        # Object stores have no atomic rename, but an object is only visible once fully written.
        write_text(spark, path, text)
        return
    with _sibling_temp_file(spark, path, text) as temp_file:
        if _scheme(fs) == "file":
            os.replace(*_local_paths(fs, temp_file, hadoop_path))
        else:
            _rename_with_overwrite(spark, fs, temp_file, hadoop_path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def _sibling_temp_file(spark: SparkSession, path: str, text: str) -> Iterator:
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, temp_file = _resolve_path(spark, temp_path)
    try:
        write_text(spark, temp_path, text)
        yield temp_file
    finally:
        fs.delete(temp_file, False)


def _rename_with_overwrite(spark: SparkSession, fs, source, target) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source, target, options)


def _scheme(fs) -> str:
    return fs.getUri().getScheme()


def _local_paths(fs, *hadoop_paths) -> list[str]:
    return [fs.makeQualified(path).toUri().getPath() for path in hadoop_paths]


def _without_checksums(fs):
    """Bypass Hadoop's local checksum files, which cannot be renamed atomically with the data."""
    return fs.getRawFileSystem() if "getRawFileSystem" in dir(fs) else fs


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class TempFolder:
    """A new temporary folder at ``path`` that can also be deleted before the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = create_temp_folder(spark, parent, label)

    def remove(self, child: str | None = None) -> None:
        """Delete the folder recursively, or only its ``child`` subfolder if given."""
        fs, hadoop_path = _resolve_path(
            self._spark, f"{self.path}/{child}" if child else self.path
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
