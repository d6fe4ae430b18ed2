"""Tests that every job with a reference SQL query matches it on the sample and edge-case datasets."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pitboss.cli import discover_jobs
from tests.support.compare import assert_matches_sql

ORDERED_JOBS = {
    "volume_drop_raw",
    "volume_drop_rollup",
    "rtp_spike",
    "rtp_spike_game_targets",
    "inactive_games",
    "inactive_games_maintenance",
    "missing_dimensions_check",
}


def reference_sql(job: Callable) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Submit the selected comparisons to a thread pool up front, since one small job leaves most cores idle."""

    def compare(job: Callable, data_dir: str) -> None:
        assert_matches_sql(
            job(spark, data_dir),
            data_dir,
            reference_sql(job),
            ordered=job.__name__ in ORDERED_JOBS,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["history"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["history"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("history", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs() if reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(comparisons, job, history):
    comparisons[job, history].result()
