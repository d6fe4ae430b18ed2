"""Tests for input readers and fault-tolerant table writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitboss.functions.clock import TimeRange
from pitboss.session import scratch_dir, shared_dir
from pitboss.sources.dataset import Dataset
from pitboss.sources.outputs import Batches, Editions
from pitboss.sources.schemas import SchemaError
from tests.support.compare import collect_rows
from tests.support.tables import arrow_table, at, bet


def test_missing_and_mistyped_columns_are_rejected(spark, tables):
    data_dir = tables()
    source_table = arrow_table("live_bets", [bet(at("10:00"))]).drop_columns(
        ["country", "bet_size"]
    )
    pq.write_table(
        source_table.append_column("bet_size", pa.array([1.5])),
        f"{data_dir}/live_bets.parquet",
    )
    with pytest.raises(
        SchemaError,
        match=r"country is missing; bet_size is double, not decimal\(18,4\)",
    ):
        Dataset(spark, data_dir).feed()


def test_nulls_are_filled_with_defaults_except_in_nullable_columns(spark, tables):
    null_fields = dict.fromkeys(
        ["game_id", "country", "bet_size", "status", "free_spins"]
    )
    feed_df = Dataset(
        spark, tables(live_bets=[bet(at("10:00"), wl_id=" X ", **null_fields)])
    ).feed()
    assert collect_rows(feed_df, "feed", "wl_id", *null_fields) == [
        ("live", " X ", "", "", 0, None, None)
    ]


def test_partitioned_input_has_only_declared_columns(spark, tmp_path):
    partition_dir = tmp_path / "live_bets.parquet" / "shard=1"
    partition_dir.mkdir(parents=True)
    source_table = arrow_table("live_bets", [bet(at("10:00"))])
    pq.write_table(source_table, partition_dir / "part.parquet")
    assert (
        Dataset(spark, str(tmp_path))["live_bets"].columns == source_table.column_names
    )


def test_feed_time_range_prunes_day_partitions(spark, tmp_path):
    in_range_dir, out_of_range_dir = (
        tmp_path / "live_bets.parquet" / f"event_day=2024-02-{day}"
        for day in ("09", "10")
    )
    for partition_dir in (in_range_dir, out_of_range_dir):
        partition_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("live_bets", [bet(at("09:59")), bet(at("23:59"))]),
        in_range_dir / "part.parquet",
    )
    (out_of_range_dir / "part.parquet").write_text(
        "Made up for the test: opening this file would fail."
    )
    feed_df = Dataset(spark, str(tmp_path)).feed(
        "live", span=TimeRange(at("10:00"), at("00:00", day=10))
    )
    assert collect_rows(feed_df, "created_at") == [(at("23:59"),)]


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a fake SparkSession, since tests cannot start a real one on a cluster."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_dir_is_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_dir(session, "rollup").startswith("hdfs:///shared/rollup-")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(make_fake_session("yarn", {}))


@pytest.fixture
def numbers(spark):
    """Factory for DataFrames with an ``id`` range and a ``part`` column equal to ``id % 2``."""
    return lambda start, end: spark.range(start, end).withColumn("part", col("id") % 2)


def ids(df: DataFrame) -> list[int]:
    return sorted(row[0] for row in collect_rows(df, "id"))


@pytest.mark.parametrize("kind", [Batches, Editions])
def test_reading_unwritten_table_raises(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError):
        kind(spark, str(tmp_path)).read()


def test_empty_overwrite_preserves_schema(spark, tmp_path, numbers):
    table = Editions(spark, str(tmp_path), "part")
    table.replace(numbers(0, 4))
    stored_df = table.overwrite(numbers(0, 0))
    assert (stored_df.dtypes, stored_df.count()) == (numbers(0, 0).dtypes, 0)
    assert Editions.found_at(spark, str(tmp_path)).read().columns == ["id", "part"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, numbers):
    table = Editions(spark, str(tmp_path), "part", rebalance=False)
    table.replace(numbers(0, 3))
    with pytest.raises(Exception, match="executor lost"):
        table.overwrite(
            numbers(10, 30).filter("assert_true(id < 29, 'executor lost') IS NULL")
        )
    assert ids(table.read()) == [0, 1, 2]


def test_paths_match_current_snapshot_and_superseded_files_are_retained(
    spark, tmp_path, numbers
):
    table = Editions(spark, str(tmp_path), "part")
    table.append(numbers(0, 4))
    old_partition_paths = table.paths([1])
    table.replace(numbers(11, 12), [1])
    table.append(numbers(4, 6))
    assert (
        ids(spark.read.parquet(*table.paths())) == ids(table.read()) == [0, 2, 4, 5, 11]
    )
    assert table.superseded() == old_partition_paths and ids(
        spark.read.parquet(*old_partition_paths)
    ) == [1, 3]
    table.replace(numbers(0, 0), [0])
    assert ids(spark.read.parquet(*table.paths())) == [5, 11]


def test_replayed_batch_is_not_written_again(spark, tmp_path, numbers):
    batch_table = Batches(spark, f"{tmp_path}/growing")
    versioned_table = Editions(spark, f"{tmp_path}/changing")
    for row_id, batch_id in enumerate((0, 1, 1)):
        batch_table.append(numbers(row_id, row_id + 1), batch_id)
        versioned_table.replace(numbers(row_id, row_id + 1), number=batch_id)
    assert (
        ids(spark.read.parquet(f"{tmp_path}/growing"))
        == ids(batch_table.read())
        == [0, 1]
    )
    assert ids(versioned_table.read()) == ids(batch_table.read(1)) == [1]
