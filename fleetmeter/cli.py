"""Command-line interface to build, test, update and query a warehouse, load CSV files, and run streams or jobs."""

import inspect
import warnings
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from fleetmeter.incremental.nightly import refresh_warehouse
from fleetmeter.incremental.updates import update_warehouse
from fleetmeter.jobs import JOBS, PACKAGES, discover_jobs
from fleetmeter.plans.project import LAYERS, MODELS, Project
from fleetmeter.quality.data_tests import DataTestWarning, ModelReport
from fleetmeter.reports.dashboard import REPORTS, serve_report
from fleetmeter.session import build_session
from fleetmeter.sources.csv_files import TripExports, load_holiday_seed, read_lines
from fleetmeter.sources.federal_holidays import (
    build_federal_holidays,
    is_federal_calendar,
)
from fleetmeter.sources.schemas import TRIP_UPDATES_SCHEMA, TRIPS_SCHEMA, SchemaMismatch
from fleetmeter.storage.tables import MissingTable
from fleetmeter.storage.warehouse import Warehouse
from fleetmeter.streaming.feed import (
    AreaDemandStream,
    FeedQualityStream,
    TipLeaderboardStream,
)
from fleetmeter.streaming.jobs import Pace
from fleetmeter.streaming.trips import (
    DailyMetricsStream,
    HolidayMonitorStream,
    RestAlertsStream,
    StagedTripsStream,
    WorkSessionsStream,
)

_PREVIEW_ROWS = 30

# Maps job name to report name for jobs that can be served from a built warehouse's marts.
_SERVED_JOBS = {report.__name__: name for name, (report, *_) in REPORTS.items()}

_STREAMS = {
    "stage_trips": lambda warehouse, _: StagedTripsStream(warehouse),
    "daily_metrics": lambda warehouse, _: DailyMetricsStream(
        warehouse, _load_holiday_calendar(warehouse)
    ),
    "work_sessions": lambda warehouse, _: WorkSessionsStream(warehouse),
    "rest_alerts": lambda warehouse, _: RestAlertsStream(warehouse),
    "holiday_monitor": lambda warehouse, _: HolidayMonitorStream(
        warehouse, _load_holiday_calendar(warehouse)
    ),
    "area_demand": lambda warehouse, _: AreaDemandStream(warehouse),
    "tip_leaderboard": lambda warehouse, options: TipLeaderboardStream(
        warehouse, _read_trip_history(warehouse, options.trips)
    ),
    "feed_quality": lambda warehouse, _: FeedQualityStream(warehouse),
}


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.prefix)


def _load_holiday_calendar(
    warehouse: Warehouse, trips: DataFrame | None = None
) -> DataFrame:
    """Return the warehouse's custom holiday seed, falling back to US federal holidays for the trips' years."""
    seed = warehouse.table("seeds", "holidays")
    has_custom_seed = seed.exists() and not is_federal_calendar(seed.read())
    return (
        seed.read()
        if has_custom_seed
        else build_federal_holidays(warehouse.spark, trips)
    )


def _read_trip_history(warehouse: Warehouse, path: str | None) -> DataFrame:
    if path is None:
        raise SystemExit("This stream starts from stored trips; name them with --trips")
    return warehouse.spark.read.schema(TRIPS_SCHEMA).parquet(path)


def _create_project(options: Namespace) -> Project:
    warehouse = _warehouse(options)
    project = Project(warehouse, options.trips)
    if not options.trips:
        project.use_table("sources", "exported_trips")
    return project


def _print_reports(reports: Iterable[ModelReport]) -> int:
    """Print the test reports and return the exit code: 1 if any test failed, otherwise 0."""
    exit_code = 0
    for report in reports:
        print(
            f"{report.model}: {report.row_count} rows, {len(report.failed)} of {len(report.outcomes)} tests failed"
        )
        for outcome in report.failed:
            print(
                f"  {outcome.test} on {outcome.column_name}: {outcome.failures} failures"
            )
            exit_code = 1
    return exit_code


def _list_jobs(_: Namespace) -> None:
    """List all jobs with their descriptions."""
    for package in PACKAGES:
        print(package)
        for name, job in discover_jobs(package).items():
            print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")


def _output_result(options: Namespace, compute: Callable[[], DataFrame]) -> int:
    """Compute a result, write or show it, and return the exit code: 1 if any data test failed, otherwise 0."""
    with warnings.catch_warnings(
        record=True, action="always", category=DataTestWarning
    ) as caught_warnings:
        result = compute()
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_PREVIEW_ROWS)
    for warning in caught_warnings:
        print(warning.message)
    return int(any(warning.category is DataTestWarning for warning in caught_warnings))


def _run(options: Namespace) -> int:
    """Run one job on a data directory, or serve a dashboard job from a warehouse's marts."""
    job, job_kwargs = JOBS[options.job], {}
    if options.warehouse and options.job in _SERVED_JOBS:
        return _output_result(
            options,
            lambda: serve_report(_warehouse(options), _SERVED_JOBS[options.job]),
        )
    if not options.data:
        raise SystemExit(f"{options.job} needs --data")
    if options.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} takes no --warehouse; keep its result with --output"
            )
        job_kwargs["warehouse"] = _warehouse(options)
    return _output_result(
        options, lambda: job(build_session(), options.data, **job_kwargs)
    )


def _refresh(options: Namespace) -> int:
    """Ingest CSV exports and trip updates into a built warehouse, rebuild its models and report what changed."""
    warehouse = _warehouse(options)
    csv_lines = options.exports and read_lines(warehouse.spark, options.exports)
    updates = options.updates and warehouse.spark.read.schema(
        TRIP_UPDATES_SCHEMA
    ).parquet(options.updates)
    return _output_result(
        options, lambda: refresh_warehouse(warehouse, csv_lines, updates)
    )


def _catalog(options: Namespace) -> int | None:
    """Publish the warehouse to the catalog, then list the published names or run a SQL query against them."""
    warehouse = _warehouse(options)
    names = warehouse.publish_all()
    if options.sql:
        return _output_result(options, lambda: warehouse.spark.sql(options.sql))
    print(*names, sep="\n")
    return None


def _unused(options: Namespace) -> None:
    """List the directories of superseded table versions, which can be deleted once their readers finish."""
    for version_dir in _warehouse(options).unused_folders():
        print(version_dir)


def _build(options: Namespace) -> int:
    """Build and test all models, or only the selected ones."""
    project = _create_project(options)
    project.holidays = _load_holiday_calendar(project.warehouse, project.source())
    if options.without_conflicts:
        project.set_aside_conflicts()
    if options.gated:
        return _print_reports(project.build_with_gates().values())
    if options.resume:
        project.resume()
    else:
        project.run(*options.select)
    return _print_reports(project.test(*options.select))


def _test(options: Namespace) -> int:
    """Run data tests on the stored models."""
    return _print_reports(_create_project(options).test(*options.select))


def _update(options: Namespace) -> None:
    """Apply a batch of trip updates to the current tables without rebuilding them."""
    warehouse = _warehouse(options)
    updates = warehouse.spark.read.schema(TRIP_UPDATES_SCHEMA).parquet(options.updates)
    update_warehouse(
        warehouse,
        _read_trip_history(warehouse, options.trips),
        _load_holiday_calendar(warehouse),
        updates,
    )


def _load(options: Namespace) -> None:
    """Load the holiday calendar or trip exports from CSV."""
    warehouse = _warehouse(options)
    csv_lines = read_lines(warehouse.spark, options.path)
    if options.content == "holidays":
        load_holiday_seed(warehouse, csv_lines)
    else:
        TripExports(warehouse).load(csv_lines)


def _stream(options: Namespace) -> None:
    """Run a streaming job that updates a live table from Parquet files arriving in a directory."""
    job = _STREAMS[options.name](_warehouse(options), options)
    job.catch_up(
        options.inbox, Pace(options.every, options.max_files, options.partitions)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, needs_warehouse: bool = True) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="the folder of the stored tables",
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the catalog namespaces, such as dev_",
        )
        return subparser

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        action=_list_jobs
    )

    run = add_command("run", _run, needs_warehouse=False)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--data", help="the folder that holds the input tables as <name>.parquet"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--exports", help="a CSV export of trips or a folder of them")
    refresh.add_argument("--updates", help="trip updates as Parquet")

    catalog = add_command("catalog", _catalog)
    catalog.add_argument("--sql", help="a query over the published names")
    for subparser in (run, refresh, catalog):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
    add_command("unused", _unused)

    build = add_command("build", _build)
    test = add_command("test", _test)
    build_modes = build.add_mutually_exclusive_group()
    for subparser, group in ((build, build_modes), (test, test)):
        subparser.add_argument(
            "--trips", help="the raw trips as Parquet; by default those loaded from CSV"
        )
        group.add_argument(
            "--select",
            nargs="+",
            default=[],
            choices=[*LAYERS, *MODELS],
            help="layers or models",
        )
    build_modes.add_argument(
        "--resume", action="store_true", help="finish the full build that was stopped"
    )
    build_modes.add_argument(
        "--gated",
        action="store_true",
        help="skip everything downstream of a failed test",
    )
    build.add_argument(
        "--without-conflicts",
        action="store_true",
        help="first quarantine trips with repeated keys",
    )

    update = add_command("update", _update)
    update.add_argument(
        "--trips",
        required=True,
        help="the raw trips before any update; read for the first batch only",
    )
    update.add_argument("--updates", required=True, help="the batch as Parquet")

    load = add_command("load", _load)
    load.add_argument("content", choices=["holidays", "trips"])
    load.add_argument("path", help="a CSV file or a folder of them")

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder in which trips or trip updates arrive",
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else catch up and stop',
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="the parts to keep the state in; fixed at the first start",
    )
    stream.add_argument(
        "--trips", help="the stored raw trips that the tip leaderboard starts from"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        return options.action(options) or 0
    except (MissingTable, SchemaMismatch) as exc:
        raise SystemExit(str(exc)) from exc
