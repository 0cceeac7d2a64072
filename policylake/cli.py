"""The command line: one subcommand per job."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from policylake import commands
from policylake.deployment import Deployment, NotConfigured, read_settings
from policylake.functions.times import as_utc
from policylake.jobs import event_files
from policylake.quality import history, suite
from policylake.queries.catalog import discover_entry_points
from policylake.schemas import EVENT_TOPIC
from policylake.session import build_session
from policylake.sources.broker import Intake, Offsets, StartingOffsets
from policylake.streaming.rollup import LATENESS
from policylake.streaming.runtime import TRIGGER_INTERVAL

Command = Callable[[Deployment, argparse.Namespace], int | None]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Times are ISO 8601, and UTC unless they name a zone."""
    parser = argparse.ArgumentParser(prog="policylake", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, help="a TOML file that describes the installation"
    )
    parser.add_argument("--warehouse", help="the folder of the stored tables")
    parser.add_argument("--data", help="a folder of input tables in Parquet")
    parser.add_argument(
        "--archive", help="a folder of messages, in the place of a broker"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *shared: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run, every=None)
        for add_options in shared:
            add_options(command)
        return command

    add(commands.load_users, _source_option)
    command = add(commands.publish_events, _source_option)
    command.add_argument("--topic", default=EVENT_TOPIC)
    command.add_argument("--partitions", type=int, default=event_files.EVENT_PARTITIONS)
    add(commands.derive_orders, _source_option)
    command = add(commands.first_load)
    command.add_argument("users", help="the users export")
    command.add_argument("events", help="the event files")
    add(commands.publish_changes, _repeat_option).add_argument(
        "--recover",
        action="store_true",
        help="take the cursors from what the topics hold",
    )

    add(commands.ingest, _pace_options, _intake_options, _window_options)
    add(commands.mirror, _pace_options, _intake_options)
    add(commands.converge, _pace_options, _revision_options)
    add(
        commands.stream_all,
        _pace_options,
        _intake_options,
        _window_options,
        _revision_options,
    )
    add(commands.work_off_backlog, _intake_options).add_argument(
        "--batches", type=int, help="stop after so many"
    )
    add(commands.alert, _pace_options)
    add(commands.alert_unpaid, _pace_options)
    add(commands.pair_orders, _pace_options)

    command = add(commands.backfill)
    command.add_argument("--topic", default=EVENT_TOPIC)
    command.add_argument("--target-table", default="event_log")
    either = command.add_mutually_exclusive_group()
    either.add_argument(
        "--beside-stream", action="store_true", help="while `ingest` is running"
    )
    either.add_argument(
        "--repair-rollup", action="store_true", help="while `ingest` is stopped"
    )
    command.add_argument(
        "--event-times",
        type=as_utc,
        nargs=2,
        metavar="TIME",
        help="only events of this period",
    )
    for end, default in (("start", "earliest"), ("end", "latest")):
        either = command.add_mutually_exclusive_group()
        either.add_argument(
            f"--{end}-offsets",
            type=partial(_range_offsets, default),
            help=f'{default}, or JSON such as {{"0": 120, "1": 95}}',
        )
        either.add_argument(
            f"--{end}-time", type=as_utc, help="a send time, not a business time"
        )

    add(commands.import_events)
    command = add(commands.reenrich)
    command.add_argument("start", type=as_utc)
    command.add_argument("end", type=as_utc, help="excluded")
    add(commands.rebuild_purchases, _match_option)
    add(commands.rebuild_rollup)
    add(commands.repair_mirror)
    command = add(commands.compact)
    command.add_argument("table")
    command.add_argument("--months", type=int, nargs="+", metavar="yyyyMM")
    add(commands.lay_out, _pace_options)
    add(commands.copy_by_user)
    add(commands.export_for_analysts).add_argument("target", help="a folder")

    command = add(commands.check, _now_option, _repeat_option)
    command.add_argument(
        "--checks", type=Path, default=suite.WAREHOUSE_CHECKS, help="a TOML file"
    )
    command.add_argument(
        "--only-due", action="store_true", help="respect each check's interval"
    )
    command.add_argument(
        "--bootstrap-schemas", action="store_true", help="only print the digests to pin"
    )
    command = add(commands.expire_results, _now_option)
    command.add_argument("--days", type=int, default=history.RETENTION.days)

    command = add(commands.query)
    command.add_argument(
        "name", nargs="?", choices=list(discover_entry_points()), metavar="name"
    )
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = read_settings(args.settings) if args.settings else {}
    paths = {"warehouse": args.warehouse, "data": args.data, "archive": args.archive}
    settings |= {name: path for name, path in paths.items() if path}
    try:
        site = Deployment(spark or build_session(), settings)
        while args.every is not None:
            args.run(site, args)
            time.sleep(args.every)
        return args.run(site, args) or 0
    except NotConfigured as problem:
        parser.error(str(problem))


def _source_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("source", help="a CSV file, a folder of them or a pattern")


def _now_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--now", type=as_utc, help="the time to take as the present")


def _repeat_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", type=float, metavar="SECONDS", help="go on after such a pause"
    )


def _match_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--match", choices=("session", "event"), default="session")


def _revision_options(command: argparse.ArgumentParser) -> None:
    _match_option(command)
    command.add_argument(
        "--log-changes", action="store_true", help="also write purchase_changes"
    )


def _window_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--window", help="fixed by the rollup's first rows; by default 1 hour"
    )
    command.add_argument("--lateness", default=LATENESS)


def _pace_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval", default=TRIGGER_INTERVAL, help="the time between batches"
    )
    command.add_argument(
        "--catch-up", action="store_true", help="work off what is there and end"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed by a stream's first start"
    )


def _intake_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--starting-offsets",
        type=_starting_offsets,
        default="earliest",
        help='earliest, latest, or JSON such as {"user_events": {"0": 120}}',
    )
    command.add_argument(
        "--intake-limit", type=int, default=Intake.limit, help="messages a batch"
    )
    command.add_argument(
        "--file-limit", type=int, default=Intake.file_limit, help="of an archive"
    )


def _offsets(by_partition: dict[str, int]) -> Offsets:
    return {int(partition): int(offset) for partition, offset in by_partition.items()}


def _range_offsets(open_end: str, text: str) -> Offsets:
    return {} if text == open_end else _offsets(json.loads(text))


def _starting_offsets(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {topic: _offsets(offsets) for topic, offsets in json.loads(text).items()}
