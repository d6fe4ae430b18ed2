"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import now, to_utc
from pitboss.plans import (
    alerts,
    feeds,
    games,
    monitor,
    quality,
    reconcile,
    rollups,
    rtp,
    streams,
    volume,
)
from pitboss.plans.defaults import SETTINGS
from pitboss.session import build_session
from pitboss.settings import Settings, load_settings, parse_duration
from pitboss.sources.dataset import Dataset
from pitboss.sources.outputs import Batches, Editions
from pitboss.stores.landed_feed import LandedFeed
from pitboss.streaming.service import MonitorService
from pitboss.streaming.stored import arriving_files

_JOB_MODULES = (
    monitor,
    volume,
    rtp,
    games,
    quality,
    rollups,
    feeds,
    reconcile,
    alerts,
    streams,
)


def _parse_instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


_INSTANT = {"type": _parse_instant, "metavar": "ISO_TIME"}
_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"metavar": "PATH"},
    str | None: {"metavar": "PATH"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: _INSTANT,
    Sequence[datetime]: {**_INSTANT, "nargs": "+"},
    datetime | None: _INSTANT,
    timedelta: {"type": parse_duration, "metavar": "DURATION"},
    Settings: {"type": partial(load_settings, base=SETTINGS), "metavar": "TOML_FILE"},
}


def serve(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    inbox_dir: str | None = None,
    settings: Settings = SETTINGS,
) -> None:
    """Monitor the live feeds until SIGTERM is received, resuming from the state in ``out_dir``.

    Watches ``inbox_dir`` for new files if it is set, and the feed tables otherwise.
    """
    stop_event = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    dataset = Dataset(spark, data_dir)
    service = MonitorService(dataset, out_dir, settings, since=now())
    service.serve(arriving_files(service, dataset, inbox_dir), stop_event)


def read_table(spark: SparkSession, *, table_dir: str) -> DataFrame:
    """Read the current snapshot of a job's output table."""
    batch_tables = (
        table
        for table in (Batches(spark, table_dir), LandedFeed(spark, table_dir).table)
        if table.has()
    )
    return (next(batch_tables, None) or Editions.found_at(spark, table_dir)).read()


def current_folders(spark: SparkSession, *, table_dir: str) -> None:
    """List the Parquet directories that make up a table's current snapshot, for use by external readers."""
    print(*Editions.found_at(spark, table_dir).paths() or [table_dir], sep="\n")


def unused_folders(spark: SparkSession, *, table_dir: str) -> None:
    """List a table's superseded directories, which are safe to delete while the table is idle."""
    for folder in Editions.found_at(spark, table_dir).superseded():
        print(folder)


def discover_jobs() -> list[Callable[..., DataFrame]]:
    """Find the public functions defined in the job modules that are annotated to return a DataFrame."""
    return [
        job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if typing.get_type_hints(job)["return"] is DataFrame
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitboss", description="Monitoring of betting feeds on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in (
        *discover_jobs(),
        serve,
        read_table,
        current_folders,
        unused_folders,
    ):
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., Any]) -> None:
    type_hints = typing.get_type_hints(command)
    for name, parameter in inspect.signature(command).parameters.items():
        if type_hints[name] not in _OPTION_KWARGS_BY_TYPE:
            continue
        option_kwargs = dict(_OPTION_KWARGS_BY_TYPE[type_hints[name]])
        if name in ("as_of", "until"):
            option_kwargs.update(
                default=now(),
                help="in UTC unless it names a zone; by default the current time",
            )
        elif name == "publish_as":
            option_kwargs.update(metavar="NAME")
        elif type_hints[name] is bool:
            option_kwargs.update(default=True, help="on by default")
        else:
            option_kwargs.update(
                default=argparse.SUPPRESS, required=parameter.default is parameter.empty
            )
        parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="how many rows to print"
        )
        parser.add_argument(
            "--export",
            metavar="PATH",
            help="write all rows to this new folder as plain Parquet",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, creating a Spark session if none is given."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    num_rows = args.pop("show", 0)
    export_path = args.pop("export", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(master)
    result_df = command(spark, **args)
    if export_path:
        result_df.write.parquet(export_path)
        result_df = spark.read.parquet(export_path)
    if num_rows:
        result_df.show(num_rows, truncate=False)
