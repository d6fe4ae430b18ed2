"""Fixtures that simulate large feeds by lowering the rows per task, and capture the query plans of writes."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from pitboss.functions.clock import HOUR, SECOND
from pitboss.operators import locality
from pitboss.sources import outputs
from tests.bulk.plans import get_query_plan
from tests.support.tables import at, bet, updated, write_tables


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(locality, "MIN_ROWS_PER_FILE", 1)


@pytest.fixture(scope="session")
def bulk_dir(tmp_path_factory) -> str:
    """Synthetic bets from 22:00 on the 8th to 02:00, with duplicates and late updates that cancel, correct or move them."""
    rng = Random(5)
    feeds = {"slot_actions": [], "live_bets": []}
    choices = {
        "game_id": ("reels", "wheel", "unlisted", None),
        "wl_id": ("casino", "other", "sandbox", "unlisted", None),
        "wl_user_id": ("a", "b", None),
        "country": ("DE", "FR", "de"),
        "currency": ("EUR", "EUR", "FUN", "GEM"),
        "converted_bet": (0, 2.5, 10, None),
        "row_version": (-2, 1, 63, 2**40),
    }
    for i in range(480):
        values = {name: rng.choice(options) for name, options in choices.items()}
        row = bet(at("22:00", day=8) + i * 30 * SECOND, **values)
        late_update = updated(row, synced_at=row["synced_at"] + 2 * HOUR)
        changes = (
            {"status": "CANCELLED"},
            {"converted_win": 7},
            {"created_at": at("23:10", day=8)},
        )
        extra_rows = rng.sample(
            [row, late_update | rng.choice(changes)], rng.randrange(3)
        )
        for table in rng.sample(list(feeds), rng.choice((1, 1, 2))):
            feeds[table] += [*extra_rows, row]
    return write_tables(tmp_path_factory.mktemp("bulk"), **feeds)


@pytest.fixture
def written(monkeypatch, tmp_path) -> dict[str, list[str]]:
    """Capture the query plan of every table write, keyed by the table's path relative to ``tmp_path``."""
    plans = defaultdict(list)
    original_write = outputs.write_parquet

    def spy_write_parquet(df, path, *args, **kwargs) -> None:
        plans[
            path.removeprefix(str(tmp_path)).partition("/_unfinished")[0].strip("/")
        ].append(get_query_plan(df))
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(outputs, "write_parquet", spy_write_parquet)
    return plans
