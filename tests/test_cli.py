"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from pitboss import cli
from pitboss.functions.clock import DAY, MINUTE, now
from tests.support.compare import collect_rows
from tests.support.tables import at, bet, bets


def test_runs_job_with_options_and_exports_result(spark, tables, tmp_path, capsys):
    settings_path = tmp_path / "site.toml"
    settings_path.write_text("[quality]\nchecks = ['country']")
    data_dir = tables(live_bets=[bet(at("08:00"), country=None), *bets(3, at("08:00"))])
    options = [
        "--as-of",
        "2024-02-09T09:03+01:00",
        "--settings",
        str(settings_path),
        "--export",
        str(tmp_path / "out"),
    ]
    cli.main(["missing_dimensions_check", "--data-dir", data_dir, *options], spark)
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("live", "country", 25.0)
    ]
    assert "25.0" in capsys.readouterr().out


def test_lists_unused_folders_and_reads_stored_table(spark, tables, tmp_path, capsys):
    data_dir = tables(live_bets=bets(7, at("08:00")))
    rollup_dir = str(tmp_path)
    cli.main(
        [
            "minute_rollup_build",
            "--data-dir",
            data_dir,
            "--rollup-dir",
            rollup_dir,
            "--show",
            "0",
        ],
        spark,
    )
    cli.main(
        ["minute_rollup_compact", "--rollup-dir", rollup_dir, "--show", "0"], spark
    )
    cli.main(["unused_folders", "--table-dir", rollup_dir], spark)
    [unused_folder] = capsys.readouterr().out.splitlines()
    assert unused_folder.endswith("rollup_day=2024-02-09")
    cli.main(["read_table", "--table-dir", rollup_dir], spark)
    assert "reels" in capsys.readouterr().out


def test_as_of_defaults_to_current_time():
    args = cli.build_parser().parse_args(
        ["minute_rollup_retention", "--data-dir", "tables", "--retention", "3d"]
    )
    assert now() - args.as_of < MINUTE and args.retention == 3 * DAY


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["minute_rollup_backfill", "--data-dir", "tables"]
        )
    assert "--rollup-dir" in capsys.readouterr().err
