"""Parquet writing and file operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Feed rows compress so well that a row group of the default size holds millions. A row group is the smallest unit
# that a task can read or a filter can skip, so smaller ones improve read parallelism and data skipping.
ROWS_PER_GROUP = 200_000

# IDs and timestamps make up most of a stored bet, and Spark's default codec compresses both poorly.
FEED_CODEC = "zstd"

# A feed row takes about 10 bytes on disk and 200 in memory, so a split of the default 128 MB cannot be sorted or
# grouped without spilling. The file open cost is scaled down to match, so a task still reads as many small files.
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_FEED_SPLIT_CONF = {_SPLIT_BYTES: 16 << 20, _OPEN_COST: 512 << 10}

_WRITE_ID_CHARS = 36


def limit_split_size(spark: SparkSession) -> None:
    """Limit the input split size so that a task's feed rows fit in memory, unless the session already sets one."""
    if spark.conf.get(_SPLIT_BYTES, None) is None:
        for name, size in _FEED_SPLIT_CONF.items():
            spark.conf.set(name, spark.conf.get(name, None) or str(size))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    group_rows: int = ROWS_PER_GROUP,
    codec: str | None = None,
) -> None:
    """Write the DataFrame as Parquet to a new directory. In ``append`` mode, the directory may already exist."""
    writer = rows.write.option("parquet.block.row.count.limit", group_rows).partitionBy(
        *partition_by
    )
    writer.parquet(path, mode, compression=codec)


def count_writes(spark: SparkSession, path: str) -> int:
    """Count the distinct writes with files in a directory. Spark file names contain a task ID, then a write ID."""
    return len(
        {
            name.split("-", 2)[-1][:_WRITE_ID_CHARS]
            for name in Folder(spark, path).matches("*.parquet")
        }
    )


@cache
def _resolve_jvm_name(name: str, member: str | None = None):
    jvm_class = getattr(SparkContext._jvm, name)
    return getattr(jvm_class, member) if member else jvm_class


def _get_paths(statuses) -> list[str]:
    """Extract the paths from a Java ``FileStatus`` array, concatenating them in the JVM to reduce Py4J round trips."""
    if not (count := 0 if statuses is None else len(statuses)):
        return []
    paths = SparkContext._gateway.new_array(
        _resolve_jvm_name("java.lang.Object"), count
    )
    hadoop_paths = _resolve_jvm_name("org.apache.hadoop.fs.FileUtil", "stat2Paths")(
        statuses
    )
    _resolve_jvm_name("java.lang.System", "arraycopy")(hadoop_paths, 0, paths, 0, count)
    return _resolve_jvm_name("org.apache.commons.lang3.StringUtils", "join")(
        paths, "\0"
    ).split("\0")


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = _resolve_jvm_name("org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, including the scheme even for the default file system."""
        return self._fs.makeQualified(self._at(name)).toString()

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def _existing(self, name: str):
        target = self._at(name)
        if not self._fs.exists(target):
            raise FileNotFoundError(self.path(name))
        return target

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._at(name)).isFile()

    def modified(self, name: str) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._existing(name)).getModificationTime()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._existing(name)).getLength()

    def stamp(self, name: str) -> tuple:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Use only for a few files."""
        fingerprints = []
        for status in self._fs.listStatus(self._at(name)):
            child = status.getPath().getName()
            info = (
                (status.getLen(), status.getModificationTime())
                if status.isFile()
                else self.stamp(f"{name}/{child}")
            )
            fingerprints.append((child, info))
        return tuple(sorted(fingerprints))

    def matches(self, pattern: str, *extra_patterns: str) -> list[str]:
        """Return the sorted relative paths that match any of the glob patterns, which must have the same depth."""
        glob_pattern = (
            f"{{{','.join((pattern, *extra_patterns))}}}" if extra_patterns else pattern
        )
        paths = _get_paths(self._fs.globStatus(self._at(glob_pattern)))
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last matching path, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, name: str) -> None:
        """Move a staged file or directory to its final path, which must not already exist."""
        target = self._at(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(source), target):
            raise OSError(f"could not rename {self.path(source)} to {name}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories that the caller created."""
        self._fs.delete(self._hadoop_path(self.root), True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the session's JVM exits."""
        self._fs.deleteOnExit(self._hadoop_path(self.root))


class Marker:
    """A small table metadata value, stored as the name of an empty directory so that updates are atomic."""

    def __init__(self, spark: SparkSession, table_path: str, name: str) -> None:
        self._folder = Folder(spark, f"{table_path}/_{name}")

    def text(self) -> str | None:
        return self._folder.last_name("*")

    def number(self) -> int | None:
        text = self.text()
        return text and int(text)

    def set(self, value: int | str) -> None:
        if (old_value := self.text()) is None:
            self._folder.make(str(value))
        elif old_value != str(value):
            self._folder.rename(old_value, str(value))
