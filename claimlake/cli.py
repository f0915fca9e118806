"""The command line: one subcommand per job that an operator schedules or an analyst asks for."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Extract, Lakehouse
from claimlake.feeds import CLAIM_FEEDS, CLAIMS_BATCH, FEEDS
from claimlake.functions.clock import now
from claimlake.functions.masking import member_columns_for
from claimlake.jobs import MONITORS, REPORTS
from claimlake.plans.access import query_as_role
from claimlake.plans.catalog import Catalog
from claimlake.plans.compaction import compact_by_month
from claimlake.plans.corrections import (
    BATCH_REPAIRS,
    replay_quarantine,
    rollback_delivery,
)
from claimlake.plans.enrolment import load_members
from claimlake.plans.erasure import erase_members, superseded_member_folders
from claimlake.plans.layout import DEFAULT_KEYS, DEFAULT_MAX_FILES, cluster_claims
from claimlake.plans.refresh import backfill, rebuild, refresh_all
from claimlake.session import build_session
from claimlake.sources.database import DatabaseTable

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _database(path: str) -> DatabaseTable:
    """Settings come from a file, so that no password shows in a process list."""
    try:
        return DatabaseTable(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _open_existing_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    """A mistyped root must not pass for an empty lakehouse."""
    lake = Lakehouse(spark, args.root, getattr(args, "as_of", None))
    if not lake.exists():
        sys.exit(f"there is no lakehouse at {args.root}")
    return lake


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the folders, tables and views that are absent."""
    Catalog(Lakehouse(spark, args.root), args.prefix).create()


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Take everything new in the landing zone through to the gold views."""
    feeds = {
        **_FEEDS_BY_NAME,
        **{name: _FEEDS_BY_NAME[name].with_multiline() for name in args.multiline},
    }
    failures = refresh_all(
        spark,
        args.root,
        args.as_of,
        args.run_at,
        feeds=[feeds[name] for name in args.feed or _FEEDS_BY_NAME],
        enrolment=args.enrolment,
        prefix=args.prefix,
    )
    for name, error in failures.items():
        print(f"{name} failed: {error}", file=sys.stderr)
    return 1 if failures else 0


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Take in the deliveries of an extract that the lakehouse does not have yet."""
    lake = Lakehouse(spark, args.root, args.as_of)
    extract = Extract(spark, args.extract)
    for name in args.feed or _FEEDS_BY_NAME:
        backfill(lake, _FEEDS_BY_NAME[name], extract.raw(_FEEDS_BY_NAME[name]))
    _init(spark, args)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Check all members, providers or diagnoses again without waiting for a delivery."""
    rebuild(_open_existing_lakehouse(spark, args), _FEEDS_BY_NAME[args.feed], now())
    _init(spark, args)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair rejected batch claims and load those that now pass."""
    changes = replay_quarantine(
        _open_existing_lakehouse(spark, args), CLAIMS_BATCH, BATCH_REPAIRS, now()
    )
    _init(spark, args)
    _write_or_show(changes, args)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take one bad delivery of claims out of silver."""
    lake = _open_existing_lakehouse(spark, args)
    feed = _FEEDS_BY_NAME[args.feed]
    if not lake.has_delivery(feed, args.landed_at):
        sys.exit(f"{feed.name} has no delivery that landed at {args.landed_at}")
    changes = rollback_delivery(lake, feed, args.landed_at)
    _init(spark, args)
    _write_or_show(changes, args)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase members, and print the folders that hold them until they are expired."""
    lake = _open_existing_lakehouse(spark, args)
    erase_members(
        lake,
        spark.read.text(args.ids).toDF("member_id").filter("trim(member_id) != ''"),
        now(),
    )
    _init(spark, args)
    for path in superseded_member_folders(lake):
        print(path)


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Store a copy of the current claims that is laid out for lookups, and print its folder."""
    lake = _open_existing_lakehouse(spark, args)
    folder = lake.root / "gold" / "claims_clustered"
    print(
        (
            cluster_claims(
                lake, folder, args.key or DEFAULT_KEYS, args.max_files
            ).location()
            / "base"
        ).path
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite small files into large ones, and print the folders that are no longer needed."""
    lake = _open_existing_lakehouse(spark, args)
    for feed in FEEDS:
        for table in (lake.bronze(feed), lake.quarantine(feed)):
            if table.has_changes():
                compact_by_month(table, args.file_megabytes * 2**20)
        lake.silver(feed).compact()
    _init(spark, args)
    tables = [
        layer(feed)
        for feed in FEEDS
        for layer in (lake.bronze, lake.quarantine, lake.silver)
    ]
    for monitor in (kind(lake) for kind in MONITORS.values()):
        monitor.compact()
        tables += monitor.tables
    for table in tables:
        for path in table.superseded():
            print(path)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor over what has reached bronze since its last run."""
    monitor = MONITORS[args.name](_open_existing_lakehouse(spark, args))
    monitor.run()
    _write_or_show(monitor.result(), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a lakehouse or an extract, without changing it."""
    report = REPORTS[args.name](spark, args.root)
    _write_or_show(
        report.selectExpr(member_columns_for(args.role, report.columns)), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the bronze, silver, gold and ops databases."""
    catalog = Catalog(_open_existing_lakehouse(spark, args), args.prefix)
    catalog.create()
    _write_or_show(query_as_role(catalog, args.query, args.role), args)


def _load_members(spark: SparkSession, args: Namespace) -> None:
    """Replace the enrolment database's member table by CSV files."""
    load_members(spark, args.files, args.enrolment)


def _build_parser() -> ArgumentParser:
    lake, dated, some_feeds, output, caller = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("root", help="the folder that holds the data")
    lake.add_argument(
        "--prefix", default="", help="goes before the catalog's database names"
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, help="the date of the checks (today)"
    )
    some_feeds.add_argument(
        "--feed", action="append", choices=_FEEDS_BY_NAME, help="only this feed"
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    caller.add_argument(
        "--role", help="emails and birth dates are masked unless it is admins"
    )
    enrolment = {
        "type": _database,
        "metavar": "FILE",
        "help": "JSON with url, table and options",
    }

    parser = ArgumentParser(prog="claimlake")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[..., int | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, parents=shared)
        subparser.set_defaults(run=run)
        return subparser

    command(_init, lake)
    refresh = command(_refresh, lake, dated, some_feeds)
    refresh.add_argument(
        "--run-at", type=datetime.fromisoformat, help="repeat it for a retry"
    )
    refresh.add_argument("--enrolment", **enrolment)
    refresh.add_argument(
        "--multiline",
        action="append",
        default=[],
        choices=_FEEDS_BY_NAME,
        help="allow line breaks in CSV quotes",
    )
    command(_backfill, lake, dated, some_feeds).add_argument("extract")
    rebuilt = [feed.name for feed in FEEDS if feed not in CLAIM_FEEDS]
    command(_rebuild, lake, dated).add_argument("feed", choices=rebuilt)
    command(_replay, lake, output)
    withdraw = command(_withdraw, lake, output)
    withdraw.add_argument("feed", choices=[feed.name for feed in CLAIM_FEEDS])
    withdraw.add_argument("landed_at", type=datetime.fromisoformat)
    command(_erase, lake).add_argument(
        "ids", help="text file with one member id per line"
    )
    cluster = command(_cluster, lake)
    cluster.add_argument(
        "--key",
        action="append",
        help=f"a column that lookups use ({', '.join(DEFAULT_KEYS)})",
    )
    cluster.add_argument("--max-files", type=int, default=DEFAULT_MAX_FILES)
    command(_compact, lake).add_argument("--file-megabytes", type=int, default=128)
    command(_monitor, lake, output).add_argument("name", choices=MONITORS)
    report = command(_report, lake, output, caller)
    report.add_argument("name", choices=REPORTS, metavar="name", help="%(choices)s")
    command(_sql, lake, output, caller).add_argument("query")
    load = command(_load_members)
    load.add_argument("files")
    load.add_argument("enrolment", **enrolment)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.run(spark or build_session(), args) or 0
