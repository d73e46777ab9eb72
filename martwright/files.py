"""File utilities for any Hadoop-compatible file system (HDFS, object storage, local disk)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint the files under ``path`` by name, size and modification time, without reading their contents."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}:{status.getModificationTime()}"
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(*listing.agg(count("*"), bit_xor(digest)).first())


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory under ``parent`` and delete it when the ``with`` block exits."""
    path, fs, hadoop_path = _create_directory(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory under ``parent`` that is deleted when the application exits."""
    path, fs, hadoop_path = _create_directory(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


def _create_directory(spark: SparkSession, parent: str):
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path
