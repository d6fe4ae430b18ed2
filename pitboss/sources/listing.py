"""Cached listing of a versioned table's current partition directories.

A stream writes one version per minute, and listing each version costs a file system call. However, only the latest
version can gain directories, and a superseded directory never becomes current again. Each process therefore lists all
versions once, and afterwards only newer versions and those it is about to read. The cache is never persisted; the
directories are the only source of truth.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import lru_cache
from typing import NamedTuple

from pitboss.sources.files import Folder

VERSION_LABEL = "edition"

# Filters partitions by their string value and the latest version that contains them.
FolderPredicate = Callable[[str, int], bool]


class _ListingState(NamedTuple):
    last: int
    completed: int | None
    newest: dict[str, int]


class ListingCache:
    """Per-process listing cache for one table. Thread-safe, and tolerates writes to the table by other processes."""

    def __init__(self, partition_by: str) -> None:
        self._partition_by = partition_by
        self._seen: _ListingState | None = None

    def newest(self, folder: Folder, predicate: FolderPredicate) -> dict[str, int]:
        """Return the latest version of each matching partition, sorted by partition value."""
        versions = [
            int(parse_folder_value(name))
            for name in folder.matches(f"{VERSION_LABEL}=*")
        ]
        if not versions:
            return {}
        commit_time = _get_commit_time(folder, versions[-1])
        latest_versions = self._updated(folder, versions, predicate) or self._listed(
            folder
        )
        self._seen = _ListingState(versions[-1], commit_time, latest_versions)
        return {
            value: version
            for value, version in sorted(latest_versions.items())
            if predicate(value, version)
        }

    def _updated(
        self, folder: Folder, versions: list[int], predicate: FolderPredicate
    ) -> dict[str, int] | None:
        """Return the refreshed listing, or None if the table is uncached, was recreated or lost a current directory."""
        cached = self._seen
        if (
            cached is None
            or cached.completed is None
            or cached.completed != _get_commit_time(folder, cached.last)
        ):
            return None
        to_refresh = {version for version in versions if version >= cached.last}
        to_refresh.update(
            version
            for value, version in cached.newest.items()
            if predicate(value, version)
        )
        listed = self._listed(folder, to_refresh)
        if any(
            version in to_refresh and listed.get(value, -1) < version
            for value, version in cached.newest.items()
        ):
            return None
        return cached.newest | {
            value: max(version, cached.newest.get(value, 0))
            for value, version in listed.items()
        }

    def _listed(
        self, folder: Folder, versions: Collection[int] | None = None
    ) -> dict[str, int]:
        patterns = (
            [f"{VERSION_LABEL}=*"]
            if versions is None
            else [
                format_numbered_folder(VERSION_LABEL, version) for version in versions
            ]
        )
        names = folder.matches(
            *(f"{pattern}/{self._partition_by}=*" for pattern in patterns)
        )
        return {
            parse_folder_value(name): int(parse_folder_value(name.partition("/")[0]))
            for name in names
        }


@lru_cache(maxsize=256)
def listing_of(path: str, partition_by: str) -> ListingCache:
    """Return the listing cache shared by this process's readers and writers of the table at ``path``."""
    return ListingCache(partition_by)


def format_numbered_folder(label: str, number: int) -> str:
    """Format a numbered directory name, zero-padded so that names sort in numeric order."""
    return f"{label}={number:010d}"


def parse_folder_value(name: str) -> str:
    """Extract the trailing number or partition value from a directory path."""
    return name.rpartition("=")[2]


def _get_commit_time(folder: Folder, version: int) -> int | None:
    """Return a version's commit time, which distinguishes it from the same version number in a recreated table."""
    try:
        return folder.modified(
            f"{format_numbered_folder(VERSION_LABEL, version)}/_SUCCESS"
        )
    except FileNotFoundError:
        return None
