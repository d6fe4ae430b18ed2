"""Row and table builders for small test inputs. All IDs, names and amounts are synthetic."""

from __future__ import annotations

import itertools
import shutil
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pitboss.functions.clock import to_utc
from pitboss.settings import Minimums, RtpRule, RtpWindow, Settings, VolumeRule
from pitboss.sources.dataset import normalize, union_feeds
from pitboss.sources.schemas import FEED_TABLES, SCHEMAS

Row = dict[str, Any]

# Lower the minimums so a few rows can trigger an alert, and use only the four-hour RTP window.
LOW_MINIMUMS = Settings(
    volume=VolumeRule(min_baseline_bets=1),
    rtp=RtpRule(
        windows=(RtpWindow(4, 21.0, slot=Minimums(1, 1, 1), live=Minimums(1, 1, 1)),)
    ),
)

_bet_numbers = itertools.count()


def at(clock: str, day: int = 9) -> datetime:
    """Return a naive UTC datetime for a time and day in February 2024. The jobs default to 12:07 on the 9th."""
    return datetime.fromisoformat(f"2024-02-01 {clock}") + timedelta(days=day - 1)


def on(day: int) -> date:
    return at("00:00", day).date()


def bet(created_at: datetime, **values: Any) -> Row:
    """Build a settled real-money bet with a unique ID and a 30-second ingestion delay."""
    return {
        "mongo_id": f"{next(_bet_numbers):024x}",
        "created_at": created_at,
        "game_id": "reels",
        "wl_id": "casino",
        "wl_user_id": "user",
        "country": "DE",
        "currency": "EUR",
        "bet_size": 10,
        "converted_bet": 10,
        "converted_win": 0,
        "status": "COMPLETED",
        "row_version": 1,
        "synced_at": created_at + timedelta(seconds=30),
        **values,
    }


def bets(count: int, created_at: datetime, **values: Any) -> list[Row]:
    return [bet(created_at, **values) for _ in range(count)]


def updated(row: Row, **values: Any) -> Row:
    """Return a copy of the row with ``row_version`` incremented and the given values applied."""
    return {**row, "row_version": row["row_version"] + 1, **values}


def reference_row(**values: Any) -> Row:
    """Build the initial version of a reference table row."""
    return {"is_deleted": False, "row_version": 1, **values}


def slot_play(
    user_id: str, bet_eur: float, win_eur: float | None, **values: Any
) -> Row:
    """Build one player's slot totals for the 15-minute bucket starting at 10:00."""
    dimensions = {"game_id": "reels", "wl_id": "casino", "wl_user_id": user_id}
    return {
        "bucket_start": at("10:00"),
        **dimensions,
        "bet_eur": bet_eur,
        "win_eur": win_eur,
        "actions": 1,
        **values,
    }


def ledger_row(game_id: str, day: date, bet_count: int = 100, **values: Any) -> Row:
    return {
        "settle_day": day,
        "game_id": game_id,
        "feed": "slot",
        "bet_count": bet_count,
        **values,
    }


def ticket(
    incident_id: int, started_at: datetime, finished_at: datetime | None, **values: Any
) -> Row:
    """Build the initial version of a support ticket, by default for a platform-wide outage."""
    return (
        reference_row(
            incident_id=incident_id,
            kind="OUTAGE",
            started_at=started_at,
            finished_at=finished_at,
        )
        | values
    )


def rule(rule_id: int = 1, **values: Any) -> Row:
    defaults = {
        "title": "Rule",
        "interval_s": 300,
        "pending_s": 0,
        "threshold": 0.0,
        "receiver": "desk",
    }
    return {
        "rule_id": rule_id,
        **defaults,
        "silence_url": "https://alerts.example/mute",
        **values,
    }


def tick(eval_ts: datetime, rule_id: int = 1, failed: bool = False) -> Row:
    return {"rule_id": rule_id, "eval_ts": eval_ts, "failed": failed}


def sample(
    eval_ts: datetime, value: float | None = 1.0, rule_id: int = 1, **values: Any
) -> Row:
    return {
        "rule_id": rule_id,
        "eval_ts": eval_ts,
        "sample_no": 0,
        "game_id": "g",
        "sample_value": value,
        **values,
    }


REFERENCE_ROWS: dict[str, list[Row]] = {
    "casinos": [
        reference_row(wl_id="casino"),
        reference_row(wl_id="other"),
        reference_row(wl_id="sandbox", is_test=True),
    ],
    "currencies": [
        reference_row(symbol="EUR"),
        reference_row(symbol="FUN", is_fun=True),
    ],
    "games": [reference_row(game_id="reels"), reference_row(game_id="wheel")],
    "game_names": [{"game_id": "reels", "game_name": "Reels"}],
}


def arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }

    def cast_decimals(row: Mapping[str, Any]) -> Row:
        return {
            **row,
            **{
                key: Decimal(str(row[key]))
                for key in decimal_columns
                if row.get(key) is not None
            },
        }

    return pa.Table.from_pylist([cast_decimals(row) for row in rows], schema)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Row] | None = None
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Reference tables default to ``REFERENCE_ROWS``."""
    return spark.createDataFrame(
        arrow_table(name, REFERENCE_ROWS[name] if rows is None else rows), SCHEMAS[name]
    )


def make_feed_df(
    spark: SparkSession, slot: Iterable[Row] = (), live: Iterable[Row] = ()
) -> DataFrame:
    """Union the slot and live rows into a normalized feed DataFrame."""
    feeds = {
        "slot": make_df(spark, "slot_actions", slot),
        "live": make_df(spark, "live_bets", live),
    }
    return normalize(union_feeds(feeds))


def write_tables(folder: Path, **rows: Iterable[Row]) -> str:
    """Write all input tables as Parquet. Omitted tables use their default reference rows or are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, REFERENCE_ROWS.get(name, ()))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def add_files(folder: Path, **rows: Iterable[Row]) -> str:
    """Append a Parquet file to each named table's directory. The first call also creates the other tables."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = arrow_table(name, rows.get(name, REFERENCE_ROWS.get(name, ())))
            pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


class GrowingTables:
    """A copy of the input tables that simulates incremental ingestion by appending files to the feed directories."""

    def __init__(self, source_dir: str, folder: Path) -> None:
        self.path = str(folder)
        self._waiting = {
            name: pq.read_table(f"{source_dir}/{name}.parquet")
            for name in FEED_TABLES.values()
        }
        self._file_numbers = itertools.count()
        folder.mkdir(parents=True)
        for name in SCHEMAS.keys() - self._waiting.keys():
            shutil.copyfile(f"{source_dir}/{name}.parquet", folder / f"{name}.parquet")

    def add_arrivals(self, cutoff: datetime = datetime.max) -> None:
        """Append a file to each feed with the pending rows whose ``synced_at`` is at or before ``cutoff``."""
        has_arrived = pc.field("synced_at") <= to_utc(cutoff)
        for name, rows in self._waiting.items():
            folder = Path(self.path, f"{name}.parquet")
            folder.mkdir(exist_ok=True)
            pq.write_table(
                rows.filter(has_arrived),
                folder / f"part-{next(self._file_numbers)}.parquet",
            )
            self._waiting[name] = rows.filter(~has_arrived)
