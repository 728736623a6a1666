"""Location parsing and file system operations that the DataFrame API does not provide.

A location is either a path on a Hadoop-compatible file system or ``table:<name>`` for a catalog table.
"""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_CATALOG_PREFIX = "table:"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{]""")


def parse_catalog_name(location: str) -> str | None:
    """Return the catalog table name from a location, or None if the location is a path."""
    return (
        location.removeprefix(_CATALOG_PREFIX)
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def partition_folder(column: str, value: str) -> str:
    """Return the escaped, Hive-style folder name for a partition value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def get_filesystem_scheme(spark: SparkSession, location: str) -> str:
    """Return the file system scheme of a path, such as ``file``, ``hdfs`` or ``s3a``."""
    fs, _ = _resolve_hadoop_path(spark, location)
    return fs.getUri().getScheme()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI as returned by ``inputFiles``."""
    fs, path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(path).getLen()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)


class ManagedFolder:
    """A uniquely named folder. Only the run that created it holds this handle, so only that run can delete it."""

    def __init__(self, spark: SparkSession, prefix: str, temporary: bool = False):
        self.location = f"{prefix}-{uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        if self._file_system.exists(self._path):
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)
        if temporary:
            self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._path, True)


def set_modification_time(
    spark: SparkSession, location: str, epoch_millis: int
) -> None:
    """Set a file's modification time, which determines its processing order in a file stream."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.setTimes(path, epoch_millis, -1)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
