"""Helpers for small marker files and folders, built on the Hadoop FileSystem API."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a signature built from a file's full path, size and modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; a no-op if ``target`` exists, so retries are idempotent."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not (
            fs.rename(_get_fs_and_path(spark, source)[1], target_path)
            or exists(spark, target)
        ):
            raise OSError(f"cannot move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON marker file atomically, raising ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(path.rpartition("/")[0], f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named folder in ``parent``, deleted on application exit unless removed earlier.

    These are the only folders that this package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
