"""Tests that partition listing scales with the data read rather than table history, and is never stale."""

from __future__ import annotations

import itertools
import os
import shutil
from collections.abc import Callable, Iterable
from pathlib import Path
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from pitboss.sources.files import Folder
from pitboss.sources.listing import VERSION_LABEL, format_numbered_folder
from pitboss.sources.outputs import Editions

_SECONDS = itertools.count(1)


def write_version(table_dir: Path, number: int, partitions: Iterable[int]) -> None:
    """Simulate another process writing a table version, using empty placeholder files."""
    version_dir = table_dir / format_numbered_folder(VERSION_LABEL, number)
    for partition in partitions:
        add_partition(version_dir, partition)
    (version_dir / "_SUCCESS").touch()
    os.utime(version_dir / "_SUCCESS", (0, next(_SECONDS)))


def add_partition(version_dir: Path, partition: int) -> None:
    (version_dir / f"part={partition}").mkdir(parents=True, exist_ok=True)
    (version_dir / f"part={partition}" / "rows.parquet").touch()


def current_folders(table_dir: Path, partitions: Iterable[int]) -> list[str]:
    """Return the latest directory for each given partition by scanning all versions."""
    return [
        str(max(paths))
        for partition in partitions
        if (paths := list(table_dir.glob(f"*/part={partition}")))
    ]


def get_listed_versions(action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the versions whose contents it lists."""
    original_matches = Folder.matches
    listed_paths = []

    def record_matches(folder: Folder, *patterns: str) -> list[str]:
        matched_paths = original_matches(folder, *patterns)
        listed_paths.extend(matched_paths)
        return matched_paths

    with mock.patch.object(Folder, "matches", record_matches):
        action()
    return sorted(
        {
            int(path.partition("/")[0].partition("=")[2])
            for path in listed_paths
            if "/" in path
        }
    )


def test_cached_read_lists_only_new_versions_and_those_of_requested_partitions(
    spark, tmp_path
):
    def open_table() -> Editions:
        return Editions(
            spark,
            str(tmp_path),
            "part",
            schema=spark.range(1).selectExpr("id", "id AS part").schema,
        )

    for minute in range(600):
        write_version(tmp_path, minute, [minute // 60])
    assert len(get_listed_versions(open_table().paths)) == 600
    write_version(tmp_path, 600, [10])
    assert get_listed_versions(lambda: open_table().read([2, 10])) == [179, 599, 600]
    assert get_listed_versions(lambda: open_table().read_between(7, 8)) == [
        479,
        539,
        600,
    ]
    assert get_listed_versions(lambda: open_table().filled(last=0)) == [59, 600]
    assert get_listed_versions(lambda: open_table().newest(since=599)) == [599, 600]
    assert get_listed_versions(open_table().paths) == [*range(59, 600, 60), 600]
    assert open_table().paths(range(12)) == current_folders(tmp_path, range(12))


def test_recreating_table_invalidates_cached_listing(spark, tmp_path):
    table_dir = tmp_path / "table"
    table = Editions(spark, str(table_dir), "part")
    for history in ([0, 0, 1], [2, 0, 1]):
        shutil.rmtree(table_dir, ignore_errors=True)
        for version, partition in enumerate(history):
            write_version(table_dir, version, [partition])
        assert table.paths() == current_folders(table_dir, range(3))


def test_versions_without_success_marker_are_always_relisted(spark, tmp_path):
    table = Editions(spark, str(tmp_path), "part")
    for version in range(3):
        add_partition(tmp_path / format_numbered_folder(VERSION_LABEL, version), 0)
    assert (
        get_listed_versions(table.paths)
        == get_listed_versions(table.paths)
        == [0, 1, 2]
    )


_PARTS = st.lists(st.integers(0, 4), min_size=1, max_size=3, unique=True)
_CHANGES = st.sampled_from(
    ["replace", "replace", "append", "clear", "lose", "begin anew"]
)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    steps=st.lists(
        st.tuples(_CHANGES, _PARTS, st.none() | _PARTS), min_size=4, max_size=12
    )
)
def test_listing_reflects_external_changes_between_reads(
    spark, tmp_path_factory, steps
):
    table_dir = tmp_path_factory.mktemp("editions") / "table"
    table = Editions(spark, str(table_dir), "part")
    write_version(table_dir, 0, [0])
    for change, partitions, requested_partitions in steps:
        match change:
            case "replace":
                write_version(table_dir, table.following(), partitions)
            case "append":
                add_partition(max(table_dir.iterdir()), partitions[0])
            case "clear" | "lose":
                for path in (
                    table.superseded()
                    if change == "clear"
                    else current_folders(table_dir, partitions)
                ):
                    shutil.rmtree(path)
            case "begin anew":
                shutil.rmtree(table_dir)
                for version, partition in enumerate(partitions):
                    write_version(table_dir, version, [partition])
        if requested_partitions:
            assert table.paths(requested_partitions) == current_folders(
                table_dir, requested_partitions
            )
    assert table.paths() == current_folders(table_dir, range(5))
