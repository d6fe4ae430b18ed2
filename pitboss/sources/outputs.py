"""Output tables stored as numbered directories of plain Parquet, each produced by a single Spark write.

Overwriting in place loses data if a job fails midway, so jobs write to a hidden staging directory and rename it on
completion. These directories are the only stored state, are never deleted, and work with any Parquet reader.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, when
from pyspark.sql.types import StructType

from pitboss.sources.files import (
    FEED_CODEC,
    ROWS_PER_GROUP,
    Folder,
    Marker,
    write_parquet,
)
from pitboss.sources.listing import (
    VERSION_LABEL,
    FolderPredicate,
    listing_of,
    format_numbered_folder,
    parse_folder_value,
)

# Spark's name for the null partition. Empty writes leave a file there to preserve the schema.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNFINISHED = "_unfinished-"


class _NumberedFolders:
    """Directories ``<label>=<number>`` under ``path``, partitioned by ``partition_by`` and sorted by ``sort_by``.

    With ``rebalance``, Spark shuffles rows by partition before writing and splits large partitions across tasks.
    Passing ``schema`` skips schema inference.
    """

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        *,
        rebalance: bool = True,
        schema: StructType | None = None,
        group_rows: int = ROWS_PER_GROUP,
    ) -> None:
        self._folder = Folder(spark, path)
        self.path = self._folder.root
        self.partition_by = partition_by
        self._spark = spark
        self._format = {"group_rows": group_rows, "codec": FEED_CODEC}
        self._partitions = [partition_by] if partition_by else []
        self._sort_by = sort_by
        self._rebalance = rebalance
        self.schema = schema

    def last(self) -> int | None:
        """Return the latest committed batch or version number, if any."""
        name = self._folder.last_name(f"{self.label}=*")
        return name and int(parse_folder_value(name))

    def following(self) -> int:
        """Return the next batch or version number."""
        last = self.last()
        return 0 if last is None else last + 1

    def has(self, number: int = 0) -> bool:
        """Return whether ``number`` or a later one is committed. By default, check for any commit."""
        last = self.last()
        return last is not None and last >= number

    def _name(self, number: int) -> str:
        return format_numbered_folder(self.label, number)

    def _arranged(self, rows: DataFrame, gather: bool) -> DataFrame:
        if gather and self._rebalance and self._partitions:
            rows = rows.hint("rebalance", *self._partitions)
        return (
            rows.sortWithinPartitions(*self._partitions, *self._sort_by)
            if self._sort_by
            else rows
        )

    def _write_hidden(self, rows: DataFrame, gather: bool = True) -> str:
        staging_dir = f"{_UNFINISHED}{uuid.uuid4().hex}"
        write_parquet(
            self._arranged(rows, gather),
            self._folder.path(staging_dir),
            self._partitions,
            **self._format,
        )
        if self._partitions and not self._folder.matches(f"{staging_dir}/*=*"):
            empty_df = rows.drop(self.partition_by).limit(0)
            write_parquet(
                empty_df,
                self._folder.path(f"{staging_dir}/{self.partition_by}={_NO_VALUE}"),
            )
        return staging_dir

    def _write(
        self,
        rows: DataFrame,
        number: int,
        required_partitions: Iterable[object] = (),
        gather: bool = True,
    ) -> None:
        staging_dir = self._write_hidden(rows, gather)
        if required_dirs := {
            f"{staging_dir}/{self.partition_by}={value}"
            for value in required_partitions
        }:
            for name in required_dirs.difference(
                self._folder.matches(f"{staging_dir}/*=*")
            ):
                self._folder.make(name)
        self._folder.rename(staging_dir, self._name(number))
        self.schema = self.schema or rows.schema

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"there is no table at {self._folder.root}")
        reader = self._spark.read.option("basePath", self._folder.root)
        if self.schema is None:
            rows = reader.parquet(*paths).drop(self.label)
            void_columns = (name for name, dtype in rows.dtypes if dtype == "void")
            return rows.withColumns(
                {name: col(name).cast("string") for name in void_columns}
            )
        return reader.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def _read_between(
        self, paths: Sequence[str], first: object | None, last: object | None
    ) -> DataFrame:
        rows = self._read(
            [
                path
                for path in paths
                if _is_between(parse_folder_value(path), first, last)
            ]
            or paths
        )
        partition_col = col(self.partition_by)
        rows = rows if first is None else rows.filter(partition_col >= first)
        return rows if last is None else rows.filter(partition_col <= last)

    def superseded(self) -> list[str]:
        """List directories with no current rows. They are safe to delete while the table has no readers or writers."""
        return [
            self._folder.path(name) for name in self._folder.matches(f"{_UNFINISHED}*")
        ]


class Batches(_NumberedFolders):
    """An append-only table. Each batch is written once, so retries are idempotent."""

    label = "batch"

    def append(self, rows: DataFrame, number: int) -> None:
        if not self.has(number):
            self._write(rows, number)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        name = f"{self.label}=*" if number is None else self._name(number)
        return self._read([self._folder.path(name)] if self.has() else [])


class PartitionedAppendTable(_NumberedFolders):
    """An append-only table that nests ``batch`` directories inside each partition, for reading by partition.

    A batch becomes visible one partition at a time. Retrying after a failure commits only the missing partitions.
    """

    label = "batch"

    def last(self) -> int | None:
        return self._complete().number()

    def append(self, rows: DataFrame, number: int) -> None:
        if self.has(number):
            return
        staging_dir = self._write_hidden(rows)
        for staged_partition in self._folder.matches(f"{staging_dir}/*=*"):
            target_dir = f"{staged_partition.removeprefix(f'{staging_dir}/')}/{self._name(number)}"
            if not self._folder.exists(target_dir):
                self._folder.rename(staged_partition, target_dir)
        self._complete().set(number)
        Folder(self._spark, self._folder.path(staging_dir)).remove()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or the given batches."""
        if batch_ids is None:
            return self.read_between(None, None)
        return self._read(
            [
                self._folder.path(f"{self.partition_by}=*/{self._name(batch_id)}")
                for batch_id in batch_ids
            ]
        )

    def read_between(self, first: object | None, last: object | None) -> DataFrame:
        """Read partitions ``first`` through ``last`` inclusive, without listing files in other partitions."""
        partitions = self._folder.matches(f"{self.partition_by}=*")
        return self._read_between(
            [self._folder.path(name) for name in partitions], first, last
        )

    def _complete(self) -> Marker:
        return Marker(self._spark, self.path, "complete")


class Editions(_NumberedFolders):
    """A copy-on-write table. Each version (an ``edition`` directory) fully rewrites the partitions it changes."""

    label = VERSION_LABEL

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> Editions:
        """Open the table at ``path``, inferring its partition column from the directory layout."""
        partition_dir = Folder(spark, path).last_name(f"{cls.label}=*/*=*")
        return cls(spark, path, partition_dir and partition_dir.partition("=")[0])

    def newest(self, since: int = 0) -> dict[str, int]:
        """Map each partition value, as a string, to its latest version, omitting versions older than ``since``."""
        return self._newest(
            lambda value, version: value != _NO_VALUE and version >= since
        )

    def paths(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List the directories containing exactly the current rows, optionally limited to the given partitions."""
        if not self._partitions:
            return self._last_path()
        requested = None if partitions is None else dict.fromkeys(map(str, partitions))
        current_dirs = self._current(
            lambda value: requested is None or value in requested
        )
        return [
            self._folder.path(current_dirs[value])
            for value in requested or current_dirs
            if value in current_dirs
        ]

    def superseded(self) -> list[str]:
        """List directories with no current rows. They are safe to delete in any order while the table is not in use.

        A dropped partition's empty directory (its tombstone) is listed only once its older copies are deleted, and
        the enclosing version directory only after that.
        """
        names = self._names()
        version_dirs = self._folder.matches(f"{self.label}=*")
        if self._partitions:
            current_dirs = set(
                {parse_folder_value(name): name for name in names}.values()
            )
            rewritten_partitions = {
                parse_folder_value(name) for name in names if name not in current_dirs
            }
            required_dirs = {
                name
                for name in current_dirs
                if parse_folder_value(name) in rewritten_partitions
                or self._has_files(name)
            }
            obsolete_dirs = (set(names) - required_dirs) | set(
                version_dirs[:-1]
            ).difference(name.partition("/")[0] for name in names)
        else:
            obsolete_dirs = version_dirs[:-1]
        return sorted(map(self._folder.path, obsolete_dirs)) + super().superseded()

    def filled(
        self, first: object | None = None, last: object | None = None
    ) -> Iterator[str]:
        """Yield the string values of the non-empty partitions in a range, in sorted order."""
        current_dirs = self._current(
            lambda value: value != _NO_VALUE and _is_between(value, first, last)
        )
        return (
            value
            for value in sorted(current_dirs, key=_partition_sort_key)
            if self._has_files(current_dirs[value])
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        if partitions is None:
            return self._read(self.paths())
        self.schema = self.schema or self.read().schema
        paths = self.paths(partitions)
        return self._read(paths) if paths else self.read_last().limit(0)

    def read_between(self, first: object | None, last: object | None) -> DataFrame:
        """Read current rows in partitions ``first`` through ``last``, without listing files in other partitions."""
        names = self._current(lambda value: _is_between(value, first, last)).values()
        return self._read_between(
            [self._folder.path(name) for name in names] or self.paths(), first, last
        )

    def read_last(self) -> DataFrame:
        """Read only the rows stored in the latest version."""
        return self._read(self._last_path())

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        number: int | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``.

        Streams pass their batch ID as ``number`` to make retries idempotent. For the meaning of ``gather``, see
        ``append``.
        """
        next_version = self.following()
        if partitions is None:
            partitions = self.newest() if self._partitions else ()
        if number is None or number >= next_version:
            self._write(rows, number or next_version, partitions, gather)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and read them back."""
        self.replace(rows)
        return self.read_last()

    def append(self, rows: DataFrame, *, gather: bool = True) -> None:
        """Append files to each partition's current directory. Retrying after a failure may duplicate rows.

        If ``gather`` is false, the shuffle is skipped and each task writes a file to every partition it has rows for.
        """
        latest_version = self.last()
        if latest_version is None:
            self._write(rows, 0, gather=gather)
            return
        partition_col = col(self.partition_by).cast("string")
        version_exprs = (
            when(partition_col == value, version)
            for value, version in self.newest().items()
        )
        versioned_rows = rows.withColumn(
            self.label,
            format_string("%010d", coalesce(*version_exprs, lit(latest_version))),
        )
        partition_columns = [self.label, self.partition_by]
        versioned_rows = (
            versioned_rows.hint("rebalance", self.partition_by)
            if gather
            else versioned_rows
        )
        sorted_rows = versioned_rows.sortWithinPartitions(
            *partition_columns, *self._sort_by
        )
        write_parquet(
            sorted_rows,
            self._folder.root,
            partition_columns,
            mode="append",
            **self._format,
        )

    def _last_path(self) -> list[str]:
        latest_version = self.last()
        return (
            []
            if latest_version is None
            else [self._folder.path(self._name(latest_version))]
        )

    def _newest(self, predicate: FolderPredicate) -> dict[str, int]:
        return listing_of(self.path, self.partition_by).newest(self._folder, predicate)

    def _current(self, predicate: Callable[[str], bool]) -> dict[str, str]:
        latest_versions = self._newest(lambda value, _: predicate(value))
        return {
            value: f"{self._name(version)}/{self.partition_by}={value}"
            for value, version in latest_versions.items()
        }

    def _has_files(self, name: str) -> bool:
        return self._folder.last_name(f"{name}/*.parquet") is not None

    def _names(self) -> list[str]:
        return self._folder.matches(
            "/".join(f"{column}=*" for column in (self.label, *self._partitions))
        )


def _partition_sort_key(value: object) -> tuple[int, str]:
    """Return a sort key that orders dates and non-negative numbers by their string form."""
    return len(str(value)), str(value)


def _is_between(value: str, first: object | None, last: object | None) -> bool:
    sort_keys = [
        _partition_sort_key(item) for item in (first, value, last) if item is not None
    ]
    return sort_keys == sorted(sort_keys)
