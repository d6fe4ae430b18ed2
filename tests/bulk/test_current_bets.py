"""Tests for resolving the current bets of a large feed."""

from __future__ import annotations

from pitboss.operators import locality
from pitboss.plans import feeds, feeds_sql
from pitboss.sources.dataset import Dataset
from tests.bulk.plans import (
    ID_RANGE_SHUFFLE,
    count_id_range_tasks,
    get_query_plan,
    parse_shuffles,
)
from tests.support.compare import assert_matches_sql


def test_deduplicates_and_counts_arbitrary_row_versions_in_one_shuffle(spark, bulk_dir):
    result = feeds.current_bets(spark, bulk_dir)
    plan = get_query_plan(result)
    assert parse_shuffles(plan) == [ID_RANGE_SHUFFLE]
    assert (
        count_id_range_tasks(plan) * locality.ROWS_PER_TASK
        >= Dataset(spark, bulk_dir).feed().count()
    )
    assert_matches_sql(result, bulk_dir, feeds_sql.CURRENT_BETS)
