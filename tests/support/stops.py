"""Fault injection helpers that fail a job after it stages files but before it commits them."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from unittest import mock

from pyspark.errors import StreamingQueryException

from pitboss.sources.files import Folder

Result = TypeVar("Result")


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def _fail_commits_when(should_stop: Callable[[str], bool]) -> Iterator[None]:
    """Call ``should_stop`` with the table path before each commit and raise ``Stopped`` if it returns true."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, staged: str, name: str) -> None:
        if name.rpartition("/")[2].startswith(("edition=", "batch=")) and should_stop(
            folder.root
        ):
            raise Stopped(folder.root)
        original_rename(folder, staged, name)

    with mock.patch.object(Folder, "rename", rename_or_fail):
        yield


def fail_from_commit(number: int) -> AbstractContextManager:
    """Fail commit ``number`` (1-based) and all subsequent commits."""
    commit_counter = itertools.count(1)
    return _fail_commits_when(lambda _: next(commit_counter) >= number)


def retry_with_injected_failures(action: Callable[[], Result]) -> Result:
    """Fail the first commit to each table and retry until the action succeeds. Assert that it failed at least once."""
    attempts = defaultdict(itertools.count)
    with _fail_commits_when(lambda table_path: next(attempts[table_path]) == 0):
        for failure_count in itertools.count():
            try:
                result = action()
            except (Stopped, StreamingQueryException) as exc:
                assert isinstance(exc, Stopped) or "Stopped" in str(exc)
            else:
                assert failure_count > 0
                return result
