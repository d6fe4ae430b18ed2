"""Views of the input tables shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitboss.functions.clock import ALL_TIME, TimeRange
from pitboss.operators import bets, rtp
from pitboss.operators.dimensions import exclude_test_casinos
from pitboss.operators.versions import current_bets
from pitboss.session import run_once, scratch_dir
from pitboss.sources.dataset import Dataset
from pitboss.stores.bet_totals import StoredDailyCounts, StoredSlotTotals
from pitboss.stores.landed_feed import LandedFeed
from pitboss.stores.minute_rollup import MinuteRollup


class Inputs(Dataset):
    """A dataset with the filtered views and rollups used by the rules.

    Each optional directory points to a materialised table to read instead of the source: ``feed_ingest`` for the
    feeds, the minute rollup, ``slot_ggr_rollup`` for the game server totals, and ``daily_rollup`` for the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        elsewhere: Mapping[str, str] | None = None,
        feed_dir: str | None = None,
        rollup_dir: str | None = None,
        slot_ggr_dir: str | None = None,
        daily_dir: str | None = None,
    ) -> None:
        super().__init__(spark, path, elsewhere)
        self._landed = feed_dir and LandedFeed(spark, feed_dir)
        self._slot_ggr_dir = slot_ggr_dir
        self._daily_dir = daily_dir
        self._rollup = run_once(
            lambda: (
                MinuteRollup(spark, rollup_dir)
                if rollup_dir
                else self.rolled_up(self.feed())
            )
        )

    def feed(self, *feeds: str, span: TimeRange = ALL_TIME) -> DataFrame:
        if not self._landed:
            return super().feed(*feeds, span=span)
        df = self._landed.read(span)
        return df.filter(col("feed").isin(*feeds)) if feeds else df

    def records(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the feed rows in ``span``, excluding test casinos."""
        return exclude_test_casinos(self.feed(span=span), self["casinos"])

    def traffic(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return ``records`` filtered to bet rows."""
        return bets.bet_rows(self.records(span))

    def play(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return real-money play as the union of slot totals and the current versions of live bets."""
        if self._slot_ggr_dir is None:
            slot_totals = self.slot_ggr()
        else:
            slot_totals = StoredSlotTotals(self.spark, self._slot_ggr_dir).read(span)
        live_bets = bets.real_money(
            self._current_live_bets(span), self["casinos"], self["currencies"]
        )
        return rtp.union_play(
            slot_totals.filter(span.contains("bucket_start")), live_bets
        )

    def _current_live_bets(self, span: TimeRange) -> DataFrame:
        rows_in_span = self.feed("live", span=span)
        if span == ALL_TIME:
            return current_bets(rows_in_span)
        candidates = (
            self._landed.around(rows_in_span).filter("feed = 'live'")
            if self._landed
            else self.raw_feed("live")
        )
        return current_bets(candidates, span, rows_in_span)

    def daily(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return daily bet counts per game: the stored rollup's days overlapping ``span``, or else the full ledger."""
        if self._daily_dir is None:
            return self.ledger()
        return StoredDailyCounts(self.spark, self._daily_dir).read(span)

    def minute_rollup(self) -> MinuteRollup:
        """Return the stored minute rollup. Without ``rollup_dir``, it is built from both full feeds on first use."""
        return self._rollup()

    def rolled_up(self, feed: DataFrame) -> MinuteRollup:
        """Build a minute rollup of ``feed`` in a scratch directory."""
        rollup = MinuteRollup(self.spark, scratch_dir(self.spark, "minute_rollup"))
        rollup.load(feed)
        return rollup

    def traffic_cells(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the minute rollup rows in ``span``, excluding test casinos."""
        return exclude_test_casinos(self.minute_rollup().cells(span), self["casinos"])
