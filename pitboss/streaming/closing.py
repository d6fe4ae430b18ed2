"""Streaming jobs that evaluate each window once, using the rows that arrived by its deadline.

A row's own ``synced_at`` determines whether it is on time, so results do not depend on file order or batch
boundaries. Windows are closed by the clock, because a stalled feed delivers no rows that could close them.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitboss.functions.clock import to_step_index, floor_step_index, step_start
from pitboss.operators import quality, volume, volume_history
from pitboss.operators.bets import traffic
from pitboss.operators.dimensions import exclude_test_casinos
from pitboss.settings import QualityRule, VolumeRule
from pitboss.sources.dataset import Dataset
from pitboss.sources.outputs import Editions
from pitboss.stores.history import HistoryTable
from pitboss.streaming.job import FeedJob


class WindowFinalizationJob(FeedJob):
    """Maintains running ``counts`` for recent windows and appends final results to ``verdicts`` as deadlines pass.

    Each window lasts ``window_size`` and its deadline is ``lag`` after its end. Counts are evicted ``lookback``
    windows after their own window closes, which keeps the state bounded.
    """

    measures: tuple[str, ...]

    def __init__(
        self,
        data: Dataset,
        path: str,
        time_column: str,
        window_size: timedelta,
        lag: timedelta,
        lookback: int = 0,
    ) -> None:
        super().__init__(path)
        self.data = data
        self.counts = Editions(data.spark, f"{path}/counts")
        self.verdicts = HistoryTable(data.spark, f"{path}/verdicts", time_column)
        self._grain = window_size
        self._lag = lag
        self._reach = lookback

    @abstractmethod
    def count(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch into additive ``measures``, grouped by ``step`` and any other keys."""

    @abstractmethod
    def judge(
        self, counts: DataFrame, first_step: int | None, last_step: int | None
    ) -> DataFrame:
        """Evaluate the windows from ``first_step`` to ``last_step``, inclusive."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.count(batch)
        if self.counts.has():
            keys = [name for name in counts.columns if name not in self.measures]
            sums = [F.sum(name).alias(name) for name in self.measures]
            counts = counts.unionByName(self.counts.read()).groupBy(*keys).agg(*sums)
        if (last_closed := self.verdicts.last()) is not None:
            counts = counts.filter(col("step") > last_closed - self._reach)
        self.counts.replace(counts, number=batch_id)

    def advance(self, as_of: datetime) -> None:
        """Finalize the open windows whose deadline is at or before ``as_of``."""
        last_step = to_step_index(as_of - self._lag, self._grain) - 1
        if self.counts.has():
            self.verdicts.append(self._judge_open(last_step), last_step)

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def result_so_far(self, until: datetime | None = None) -> DataFrame:
        """Write provisional results for ``open`` windows ending by ``until``, and return them with the final results."""
        last_step = until and to_step_index(until, self._grain) - 1
        provisional = Editions(self.data.spark, f"{self.path}/open").overwrite(
            self._judge_open(last_step)
        )
        return (
            provisional.unionByName(self.result())
            if self.verdicts.has()
            else provisional
        )

    def _judge_open(self, last_step: int | None) -> DataFrame:
        """Evaluate open windows through ``last_step``. Each ``verdicts`` batch is numbered by the last step it closed."""
        last_closed = self.verdicts.last()
        return self.judge(
            self.counts.read(),
            None if last_closed is None else last_closed + 1,
            last_step,
        )


class MissingFieldsJob(WindowFinalizationJob):
    """Runs the missing-field checks for every window. Rows that arrive after their window's deadline are ignored."""

    columns = ("created_at", "synced_at", *quality.CHECKED_COLUMNS)
    measures = ("records", "flagged")

    def __init__(self, data: Dataset, path: str, rule: QualityRule) -> None:
        super().__init__(data, path, "minute_start", rule.window, rule.lag)
        self._rule = rule

    def count(self, batch: DataFrame) -> DataFrame:
        rule = self._rule
        on_time_rows = quality.in_time(batch, rule).withColumn(
            "step", floor_step_index("created_at", rule.window)
        )
        records = exclude_test_casinos(on_time_rows, self.data["casinos"])
        return quality.count_flags(
            records, quality.built_in_checks(rule.checks, self.data), "step"
        )

    def judge(
        self, counts: DataFrame, first_step: int | None, last_step: int | None
    ) -> DataFrame:
        step = col("step")
        due_counts = counts.filter(
            step.between(
                step if first_step is None else first_step,
                step if last_step is None else last_step,
            )
        )
        minute_start = step_start(step, self._rule.window).alias("minute_start")
        return quality.with_null_pct(
            due_counts.select(minute_start, "feed_type", "field", *self.measures)
        )


class VolumeDropJob(WindowFinalizationJob):
    """Evaluates the volume rule for every bucket, counting row versions. Late rows still count in later baselines."""

    columns = ("created_at", "synced_at", "game_id", "wl_id", "bet_size")
    measures = ("bets",)

    def __init__(self, data: Dataset, path: str, rule: VolumeRule) -> None:
        super().__init__(
            data,
            path,
            "bucket_start",
            rule.bucket,
            rule.lag,
            volume_history.baseline_lookback_buckets(rule),
        )
        self._rule = rule

    def count(self, batch: DataFrame) -> DataFrame:
        return volume_history.arrival_counts(
            traffic(batch, self.data["casinos"]), self._rule
        )

    def judge(
        self, counts: DataFrame, first_step: int | None, last_step: int | None
    ) -> DataFrame:
        scores = volume_history.score_buckets(counts, self._rule, last_step, first_step)
        return scores.filter(~volume.is_excluded(self._rule)).drop("step")
