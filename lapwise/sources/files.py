"""Utilities for small control files on any Hadoop-compatible file system."""

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, target = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, join(target.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(
            f"{path} exists already; is another job writing to the same table?"
        )


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application has just created for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_if_temporary(spark: SparkSession, path: str) -> None:
    """Delete a directory now if it was marked by :func:`remove_at_exit`. Other paths are ignored."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this application created and no longer needs."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} cannot be renamed to {new_path}")


def replace(spark: SparkSession, draft: str, path: str) -> None:
    """Move a fully written file to ``path``, overwriting any existing file. Atomic on local disk and HDFS."""
    fs, source = _resolve_path(spark, draft)
    _, target = _resolve_path(spark, path)
    if fs.isDirectory(target):
        raise IsADirectoryError(f"{path} is a folder")
    if fs.getUri().getScheme() != "file" or not fs.rename(source, target):
        fs_package = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileUtil.rename(fs, source, target, options)


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration. Cached, as a class lookup costs one JVM call per name segment."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
