"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_MARKER_BYTES = 8


def join_path(base: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return posixpath.join(str(base), *parts)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete that directory on exit."""
    path = join_path(parent, uuid.uuid4().hex)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_marker(spark: SparkSession, path: str, value: int = 0) -> None:
    """Write a completion marker file that stores an integer value."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeLong(value)


def read_marker(spark: SparkSession, path: str) -> int | None:
    """Return the value stored by :func:`write_marker`, or ``None`` if the marker is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (
        not fs.exists(hadoop_path)
        or fs.getFileStatus(hadoop_path).getLen() < _MARKER_BYTES
    ):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readLong()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def path_fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    """Return the path, modification time, file count and size, which are enough to detect a table overwrite."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        path,
        fs.getFileStatus(hadoop_path).getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )


def hash_input_files(df: DataFrame) -> str:
    """Hash a DataFrame's input file paths. Paths identify the data because Spark never reuses a file name."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
