"""The command line. It exits with 1 on a crash, 2 if called wrongly and 3 if a load is refused."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import JOBS, STREAMS
from starloom.operators.changes import summarize_table_changes
from starloom.operators.frames import filter_without_pushdown
from starloom.operators.star import create_star_view
from starloom.period import parse_run_date
from starloom.plans import (
    enforcement,
    ingest,
    intake,
    maintenance,
    mending,
    spellings,
    star_table,
)
from starloom.plans.load import ErrorMode, LoadRefusedError
from starloom.session import build_session
from starloom.sources.catalog import DEFAULT_SCHEMA
from starloom.sources.feed import FeedError, feed_path
from starloom.sources.landing import import_feed, land_feed
from starloom.sources.source import FORMATS, FeedSource
from starloom.sources.warehouse import MissingTableError, Warehouse, open_tables
from starloom.streaming.feed_stream import FeedStream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the eleven tables, empty."""
    Warehouse(spark, args.target).create_tables()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the lines of one sale date, or of a range of them, all or nothing."""
    last = args.through or args.run_date
    print(
        ingest.load_range(
            spark, args.run_date, last, _build_feed_source(args), args.target, args.mode
        )
    )


def _load_all(spark: SparkSession, args: Arguments) -> None:
    """Fill a new warehouse from the whole feed."""
    print(ingest.run_full_load(spark, _build_feed_source(args), args.target))


def _scheduled(spark: SparkSession, args: Arguments) -> None:
    """Run the strict daily load for a scheduler, trying again once after an unexpected error."""
    schedule_date = args.schedule_date or datetime.now(UTC).strftime("%Y%m%d")
    report = ingest.run_scheduled(
        spark, schedule_date, _build_feed_source(args), args.target, args.run_date
    )
    if report.problems:
        raise LoadRefusedError(report)
    print(report)


def _reload_late(spark: SparkSession, args: Arguments) -> None:
    """Load again the days for which lines arrived late between two dates."""
    days = ingest.load_late_arrivals(
        spark, args.first, args.last, _build_feed_source(args), args.target
    )
    _write_or_show(days.orderBy("sale_date"), args)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Keep the feed typed and by sale date, so that loads with --format landed read one day."""
    land_feed(_build_feed_source(args).raw(spark), args.folder)


def _import_feed(spark: SparkSession, args: Arguments) -> None:
    """Add the new lines to the raw feed beside the tables, which the checks and profiles read."""
    import_feed(_build_feed_source(args).raw(spark), feed_path(args.target))


def _take_in(spark: SparkSession, args: Arguments) -> None:
    """Add a CSV export to the table delivered_lines, once and whole, and record the delivery."""
    outcome = intake.ingest_delivery(
        Warehouse(spark, args.target), args.name, args.export
    )
    if outcome not in (intake.LANDED, intake.ALREADY_LANDED):
        raise FeedError(f"{args.name} was refused: {outcome}.")
    print(outcome)


def _load_mended(spark: SparkSession, args: Arguments) -> None:
    """Load the whole feed, filling faulty cells from other lines and stored rows where possible."""
    print(
        mending.load_with_repairs(
            Warehouse(spark, args.target), _build_feed_source(args).lines(spark)
        )
    )


def _merge_spellings(spark: SparkSession, args: Arguments) -> None:
    """Merge the lookup members that differ only in case, spacing or Unicode form."""
    warehouse = Warehouse(spark, args.target)
    established = (
        warehouse.current() if args.prefer is None else warehouse.at(args.prefer)
    )
    sound = filter_without_pushdown(
        _build_feed_source(args).lines(spark), "status = 'sound'"
    )
    spellings.merge_name_variants(warehouse, sound, established)


def _enforce(spark: SparkSession, args: Arguments) -> None:
    """Move the rows that break a constraint, and those that depend on them, to rejected_ tables."""
    enforcement.enforce_constraints(Warehouse(spark, args.target))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow the Parquet feed files that arrive in a folder."""
    warehouse = Warehouse(spark, args.target)
    feed = FeedStream(args.inbox, warehouse, args.interval, args.files_per_batch)
    STREAMS[args.job](feed).awaitTermination()


def _refresh_star(spark: SparkSession, args: Arguments) -> None:
    """Bring the written star up to date and publish its changes."""
    star_table.refresh_star(Warehouse(spark, args.target))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files that many loads leave behind."""
    for name, files in maintenance.compact(Warehouse(spark, args.target)).items():
        print(f"{name}: merged {files} files")


def _history(spark: SparkSession, args: Arguments) -> None:
    """List the published versions."""
    warehouse = Warehouse(spark, args.target)
    for version in warehouse.versions():
        notes = warehouse.at(version).notes
        print(version, notes["published_at"], notes["summary"])


def _changes(spark: SparkSession, args: Arguments) -> None:
    """Count the rows that were inserted, updated and deleted between two versions."""
    warehouse = Warehouse(spark, args.target)
    changes = summarize_table_changes(
        warehouse.at(args.before), warehouse.at(args.after)
    )
    _write_or_show(changes.orderBy("table_name"), args)


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Undo everything that was published after a version."""
    Warehouse(spark, args.target).restore(args.version)


def _share(spark: SparkSession, args: Arguments) -> None:
    """Keep views of the tables and the star in a schema of the catalog, from now on."""
    Warehouse(spark, args.target).share(args.schema)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the tables and the view vw_sales_star."""
    tables = open_tables(spark, args.target)
    tables.create_views()
    if tables.is_complete:
        create_star_view(tables)
    _write_or_show(spark.sql(args.statement), args)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a report, check, profile, model or rehearsal."""
    job = JOBS[args.job]
    _write_or_show(job(spark, args.target, **_parse_job_options(job, args.set)), args)


def _build_feed_source(args: Arguments) -> FeedSource:
    return FeedSource(args.source, args.format, tuple(args.date_format))


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.format(args.output_format).options(header=True, escape='"').save(
            args.output
        )
    else:
        rows.show(args.show, truncate=False)


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict:
    """Read NAME=VALUE pairs as the types of the job's defaults."""
    _, _, *options = inspect.signature(job).parameters.values()
    types = {o.name: str if o.default is None else type(o.default) for o in options}
    pairs = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := pairs.keys() - types.keys():
        known = ", ".join(types) or "none"
        raise ValueError(
            f"{job.__name__} has no option {min(unknown)}. Its options: {known}."
        )
    return {name: types[name](value) for name, value in pairs.items()}


def _date(text: str) -> str:
    try:
        parse_run_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _build_parent_parser(name: str, meaning: str) -> argparse.ArgumentParser:
    """Shared options, starting with one that an environment variable can stand in for."""
    options = argparse.ArgumentParser(add_help=False)
    variable = f"STARLOOM_{name.upper()}"
    default = os.environ.get(variable)
    meaning = f"{meaning}; defaults to ${variable}"
    options.add_argument(
        f"--{name}", default=default, required=not default, help=meaning
    )
    return options


def build_parser() -> argparse.ArgumentParser:
    target = _build_parent_parser("target", "the folder of the warehouse")
    source = _build_parent_parser("source", "the export: a file, or a folder of files")
    source.add_argument("--format", choices=FORMATS, default="csv")
    source.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further spelling, such as dd/MM/yyyy",
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="a new folder for the whole result")
    result.add_argument(
        "--output-format", choices=("parquet", "csv", "json"), default="parquet"
    )
    result.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    commands.add_parser("jobs", help="List the jobs that run offers.")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        purpose = action.__doc__
        own = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        own.set_defaults(action=action)
        return own

    command(_init, target)
    load = command(_load, source, target)
    load.add_argument("run_date", type=_date, help="YYYYMMDD")
    load.add_argument("--through", type=_date, help="the last date of a range")
    load.add_argument(
        "--mode", choices=[mode.value for mode in ErrorMode], default="strict"
    )
    command(_load_all, source, target)
    scheduled = command(_scheduled, source, target)
    scheduled.add_argument(
        "--schedule-date", type=_date, help="defaults to today in UTC"
    )
    scheduled.add_argument(
        "--run-date", type=_date, help="overrides the schedule's date"
    )
    reload_late = command(_reload_late, source, target, result)
    reload_late.add_argument("first", type=_date)
    reload_late.add_argument("last", type=_date)
    command(_land, source).add_argument("folder")
    command(_import_feed, source, target)
    take_in = command(_take_in, target)
    take_in.add_argument("name", help="what the export is known by if it comes again")
    take_in.add_argument("export")
    command(_load_mended, source, target)
    merge = command(_merge_spellings, source, target)
    merge.add_argument(
        "--prefer", type=int, help="a version whose members outlive newer ones"
    )
    command(_enforce, target)
    stream = command(_stream, target)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_refresh_star, target)
    command(_compact, target)
    command(_history, target)
    changes = command(_changes, target, result)
    changes.add_argument("before", type=int)
    changes.add_argument("after", type=int)
    command(_restore, target).add_argument("version", type=int)
    command(_share, target).add_argument("schema", nargs="?", default=DEFAULT_SCHEMA)
    command(_sql, target, result).add_argument("statement")
    run = command(_run, target, result)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="{asctime} [{levelname}] {message}", style="{")
    logging.getLogger("starloom").setLevel(args.log_level)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except LoadRefusedError as refusal:
        print(refusal.report)
        return 3
    except (ValueError, FileExistsError, MissingTableError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    return 0
