"""Tests for the physical plan properties that determine whether the jobs scale on a cluster."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pitboss.operators import evaluations
from pitboss.operators.versions import current_bets
from pitboss.plans import (
    feeds,
    games,
    quality,
    quality_sql,
    rollups,
    rollups_sql,
    rtp,
    rtp_sql,
    volume,
    volume_sql,
)
from pitboss.sources import dataset
from pitboss.sources.dataset import Dataset
from pitboss.stores.minute_rollup import MinuteRollup
from tests.support.compare import assert_matches_sql


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with configured(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_volume_drop_raw_pushes_down_time_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(volume.volume_drop_raw(spark, sample_dir))
    [scan] = find_file_scans(plan, "slot_actions")
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan
    assert scan.endswith(
        "struct<created_at:timestamp,game_id:string,wl_id:string,bet_size:decimal(18,4)>"
    )
    assert "TakeOrderedAndProject" in plan


def test_volume_drop_rollup_prunes_partitions_and_does_not_scan_feeds(
    spark, sample_dir, plan_of
):
    plan = plan_of(volume.volume_drop_rollup(spark, sample_dir))
    [scan] = find_file_scans(plan, "minute_rollup")
    assert re.search(r"PartitionFilters: \[[^]]*rollup_day#\d+ >= 2024-02-08", scan)
    assert not find_file_scans(plan, "slot_actions")


def test_raw_rules_prune_partitions_of_ingested_feed(
    spark, awkward_dir, tmp_path, plan_of
):
    feeds.feed_ingest(spark, awkward_dir, out_dir=str(tmp_path / "landed"))
    for job, sql in (
        (volume.volume_drop_raw, volume_sql.VOLUME_DROP_RAW),
        (quality.missing_dimensions_check, quality_sql.MISSING_DIMENSIONS_CHECK),
    ):
        result_df = job(spark, awkward_dir, feed_dir=str(tmp_path / "landed"))
        [scan] = find_file_scans(plan_of(result_df), "landed")
        assert re.search(r"PartitionFilters: \[[^]]*event_day#\d+ <= 2024-02-09", scan)
        assert_matches_sql(result_df, awkward_dir, sql)


def test_all_missing_field_checks_share_one_scan_and_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(quality.missing_dimensions_check(spark, sample_dir))
    assert (
        len(find_file_scans(plan, "slot_actions"))
        == len(find_file_scans(plan, "live_bets"))
        == 1
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1


def test_bet_versions_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(current_bets(Dataset(spark, sample_dir).feed()))
    assert re.search(
        r"Exchange hashpartitioning\(mongo_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_rtp_spike_prunes_partitions_and_reads_only_version_columns_for_other_days(
    spark, awkward_dir, tmp_path, plan_of
):
    feeds.feed_ingest(spark, awkward_dir, out_dir=str(tmp_path / "landed"))
    spikes_df = rtp.rtp_spike(spark, awkward_dir, feed_dir=str(tmp_path / "landed"))
    plan = plan_of(spikes_df)
    scans = find_file_scans(plan, "landed")
    [other_days_scan] = [
        scan
        for scan in scans
        if not re.search(r"PartitionFilters: \[[^]]*>= 2024-02-08", scan)
    ]
    assert other_days_scan.endswith(
        "struct<feed:string,mongo_id:string,created_at:timestamp,row_version:bigint>"
    )
    assert re.search(r"Join \[mongo_id#\d+\], \[mongo_id#\d+\], LeftSemi", plan)
    assert_matches_sql(spikes_df, awkward_dir, rtp_sql.RTP_SPIKE)


@pytest.mark.parametrize(
    "job",
    [volume.volume_drop_rollup, games.inactive_games],
    ids=lambda job: job.__name__,
)
def test_rule_builds_full_rollup_when_none_is_stored(spark, awkward_dir, job):
    input_files = job(spark, awkward_dir).inputFiles()
    [rollup_path] = {
        path.partition("/edition=")[0]
        for path in input_files
        if "minute_rollup" in path
    }
    assert_matches_sql(
        MinuteRollup(spark, rollup_path).counts(),
        awkward_dir,
        rollups_sql.MINUTE_ROLLUP_BUILD,
    )


def test_player_steps_are_shuffled_before_window_expansion(spark, sample_dir, plan_of):
    plan = plan_of(rtp.rtp_window_scores(spark, sample_dir))
    player_exchanges = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning(wl_user_id" in line
    ]
    assert player_exchanges and not any(
        "window_label" in line for line in player_exchanges
    )


@pytest.mark.parametrize(
    "job", [rtp.rtp_gate_coverage, rtp.backtest_rtp_spike], ids=lambda job: job.__name__
)
def test_rtp_history_jobs_scan_each_source_once(spark, awkward_dir, plan_of, job):
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        plan = plan_of(job(spark, awkward_dir))
    assert (
        len(find_file_scans(plan, "live_bets"))
        == len(find_file_scans(plan, "slot_ggr"))
        == 1
    )


def test_rollup_with_one_load_per_day_is_read_without_shuffle(
    spark, awkward_dir, plan_of
):
    assert "Exchange" not in plan_of(rollups.minute_rollup_build(spark, awkward_dir))


def test_reference_tables_too_large_to_broadcast_give_same_result(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(dataset, "ONE_TASK_BYTES", 0)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            quality.bad_value_report(spark, awkward_dir),
            awkward_dir,
            quality_sql.BAD_VALUE_REPORT,
        )
