"""Build a monthly tension index from a feed of coded news events, and query it."""

from __future__ import annotations

import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.catalog import QUERIES
from tidegauge.dataset import Inputs, MissingTable
from tidegauge.operators.index import CODE_PREFIX
from tidegauge.plans.dashboard import (
    format_for_display,
    view_category_runs,
    view_components,
    view_details,
    view_headlines,
)
from tidegauge.plans.migration import (
    ForeignFile,
    reconcile_external_index,
    import_external_state,
)
from tidegauge.plans.schedule import Schedule, replay_daily_schedule
from tidegauge.plans.serving import serve_panels
from tidegauge.plans.updates import (
    DAYS_PER_COMMIT,
    IncompleteHistory,
    Progress,
    publish_index,
    run_refilter,
    run_update,
    summarise_run,
)
from tidegauge.runtime import SESSION_TUNING
from tidegauge.schemas import INPUT_TABLES
from tidegauge.settings import DEFAULT_SETTINGS, IndexSettings, RunWindow, Settings
from tidegauge.sources.archives import read_archive_files, stream_archive_files
from tidegauge.sources.feeds import ArchiveFeed, Feed, LineFileFeed, ReportFeed
from tidegauge.sources.published import NoIndex, read_index
from tidegauge.sources.state import StateFolder
from tidegauge.streaming.index import IndexStream

log = logging.getLogger(__name__)

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


class NothingToShow(Exception):
    """The command has no data to work on. The message says what to do about it."""


def _create_feed(spark: SparkSession, options: Namespace) -> Feed:
    if options.archives:
        return ArchiveFeed(read_archive_files(spark, options.archives))
    if options.files:
        return LineFileFeed(spark, options.files)
    return ReportFeed(
        spark.read.schema(INPUT_TABLES["feed_reports"]).parquet(options.reports)
    )


def _create_run_window(options: Namespace) -> RunWindow:
    return RunWindow(options.run_date, options.start, options.end)


def _show_run_summary(
    state: StateFolder, progress: Progress, settings: IndexSettings
) -> None:
    if state.index.read().filter(F.year("month") == settings.base_year).isEmpty():
        log.warning(
            "The index has no month in %d, so its base is all months.",
            settings.base_year,
        )
    summarise_run(state, progress, settings).show(vertical=True)


def _show_all_rows(calendar_table: DataFrame) -> None:
    calendar_table.orderBy(calendar_table.columns[0]).show(calendar_table.count())


def update(spark: SparkSession, options: Namespace) -> None:
    """Ingest the days that aren't processed yet and publish the index."""
    feed = _create_feed(spark, options)
    state = StateFolder(spark, options.state)
    progress = run_update(
        feed,
        state,
        _create_run_window(options),
        options.settings,
        days_per_save=options.days_per_save,
    )
    _show_run_summary(state, progress, options.settings.index)


def refilter(spark: SparkSession, options: Namespace) -> None:
    """Ingest all days again under new filters, replacing the saved state."""
    feed = _create_feed(spark, options)
    state = StateFolder(spark, options.state)
    progress = run_refilter(feed, state, _create_run_window(options), options.settings)
    _show_run_summary(state, progress, options.settings.index)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Ingest archives as a stream and publish the index after each batch."""
    job = IndexStream(spark, options.state, options.settings)
    archives = stream_archive_files(spark, options.archives, options.files_per_batch)
    if options.every:
        job.start(archives, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(archives)


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Publish the index again from the saved state, for instance with new severities."""
    publish_index(StateFolder(spark, options.state), options.settings)


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Start from a store and a ledger that another tool wrote, and check its index."""
    state = StateFolder(spark, options.state)
    store, ledger, index = (
        ForeignFile(getattr(options, table), options.names.get(table, {}))
        for table in ("store", "ledger", "index")
    )
    import_external_state(state, store, ledger, options.settings)
    if options.index:
        _show_all_rows(reconcile_external_index(state, index))


def replay(spark: SparkSession, options: Namespace) -> None:
    """Show what daily updates at a given time would record, publish and lose. Changes nothing."""
    schedule = Schedule(options.first, options.last, options.at, options.start)
    inputs = Inputs(options.data, options.state, options.settings)
    _show_all_rows(replay_daily_schedule(spark, inputs, schedule))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the saves into one, and list the folders that are no longer needed."""
    state = StateFolder(spark, options.state)
    state.compact()
    print("\n".join(state.superseded_paths()))


def _create_view_request(spark: SparkSession, options: Namespace) -> DataFrame:
    weights = options.weights or map(float, astuple(options.settings.index.weights))
    visit = (
        0,
        options.run_date,
        options.start or date.min,
        options.end or date.max,
        *weights,
    )
    return spark.createDataFrame([visit], INPUT_TABLES["view_requests"])


def show(spark: SparkSession, options: Namespace) -> None:
    """Print all the dashboard's figures, under any weights and date range."""
    index = StateFolder(spark, options.state).index.read()
    settings = options.settings.index
    if index.isEmpty():
        raise NothingToShow("The index is empty. Run an update first.")
    views = _create_view_request(spark, options)
    details = view_details(views, index, settings)
    months = details.count()
    if not months:
        raise NothingToShow("No month of the index starts in that range.")
    format_for_display(view_headlines(views, index, settings)).drop("view_id").show(
        vertical=True
    )
    format_for_display(details).orderBy("row_no").drop("view_id", "row_no").show(months)
    codes = index.select("month", index.colRegex(f"`{CODE_PREFIX}.*`"))
    for table in (
        view_components(views, index, settings).drop("view_id"),
        view_category_runs(views, index, settings).drop("view_id"),
        codes.join(details.select("month"), "month", "left_semi"),
    ):
        _show_all_rows(table)


def serve(spark: SparkSession, options: Namespace) -> None:
    """Write every dashboard panel for one visit or many, from the published index file alone."""
    index_file = StateFolder(spark, options.state).index.file
    if read_index(spark, index_file).isEmpty():
        raise NothingToShow("The index is empty. Run an update first.")
    reader = spark.read.schema(INPUT_TABLES["view_requests"])
    views = (
        reader.parquet(options.views)
        if options.views
        else _create_view_request(spark, options)
    )
    serve_panels(views, index_file, options.settings.index).write(options.out)


def export(spark: SparkSession, options: Namespace) -> None:
    """Print the current index as CSV, for a path of your choice or for another tool."""
    text = StateFolder(spark, options.state).index.text()
    if text is None:
        raise NothingToShow("No index is published. Run an update first.")
    sys.stdout.write(text)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of input tables, a state folder, or both."""
    if not (options.data or options.state):
        raise NothingToShow("Name the input with --data, --state or both.")
    has_own_visit = options.weights or options.start or options.end or not options.data
    frames = (
        {"view_requests": _create_view_request(spark, options)} if has_own_visit else {}
    )
    inputs = Inputs(options.data, options.state, options.settings, frames, options.keep)
    result = QUERIES[options.name](spark, inputs)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=60)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _read_settings(path: str) -> Settings:
    return Settings.from_dict(_read_json(path))


def _add_date_arguments(parser: ArgumentParser, default_start: date | None) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--start", **_DATE_ARG_OPTIONS, default=default_start, help="first day"
    )
    parser.add_argument("--end", **_DATE_ARG_OPTIONS, help="last day")
    parser.add_argument(
        "--run-date",
        **_DATE_ARG_OPTIONS,
        default=today,
        help="today in UTC if left out",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidegauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--state",
            required=run not in (query, replay),
            help="folder of store, ledger and index",
        )
        command.add_argument(
            "--settings",
            type=_read_settings,
            default=DEFAULT_SETTINGS,
            help="a JSON file",
        )
        return command

    updating = add(update)
    updating.add_argument("--days-per-save", type=int, default=DAYS_PER_COMMIT)
    for command in (updating, add(refilter)):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--archives", help="folder of daily ZIP archives")
        source.add_argument("--files", help="folder of unpacked daily files")
        source.add_argument("--reports", help="Parquet table of parsed reports")
        _add_date_arguments(command, RunWindow.start)

    streaming = add(stream)
    streaming.add_argument(
        "--archives", required=True, help="folder in which archives land"
    )
    streaming.add_argument("--files-per-batch", type=int, default=DAYS_PER_COMMIT)
    streaming.add_argument(
        "--every", help='keep running and look this often, as in "5 minutes"'
    )

    add(rebuild)
    add(compact)
    add(export)

    migrating = add(migrate)
    migrating.add_argument(
        "--store", required=True, help="Parquet of kept reports or events"
    )
    migrating.add_argument(
        "--ledger", required=True, help="CSV of day, volume and status"
    )
    migrating.add_argument(
        "--index", help="CSV of the tool's index, to compare with the rebuild"
    )
    migrating.add_argument(
        "--names",
        type=_read_json,
        default={},
        help="a JSON file that maps column names, by table",
    )

    replaying = add(replay)
    replaying.add_argument("--data", required=True, help="folder of input tables")
    replaying.add_argument(
        "--first", **_DATE_ARG_OPTIONS, required=True, help="date of the first run"
    )
    replaying.add_argument(
        "--last", **_DATE_ARG_OPTIONS, required=True, help="date of the last run"
    )
    replaying.add_argument(
        "--start", **_DATE_ARG_OPTIONS, default=Schedule.start, help="first day"
    )
    replaying.add_argument(
        "--at", type=time.fromisoformat, default=Schedule.at, help="HH:MM, UTC"
    )

    serving = add(serve)
    serving.add_argument(
        "--views", help="Parquet table of visits, in place of weights and dates"
    )
    serving.add_argument(
        "--out", required=True, help="write the panels below this new folder"
    )

    querying = add(query)
    for command in (add(show), serving, querying):
        parts = ("SEVERITY", "COUNT", "SCORE")
        command.add_argument("--weights", type=float, nargs=3, metavar=parts)
        _add_date_arguments(command, None)

    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    querying.add_argument("--data", help="folder of input tables")
    querying.add_argument(
        "--out", help="write Parquet to this new folder instead of printing"
    )
    querying.add_argument(
        "--keep", help="keep what the query's job writes below this folder"
    )
    return parser


def _get_spark_session() -> SparkSession:
    # Locally all cores would share 1 GB, too little for a daily archive on each. Give every
    # core what a default executor has. Any memory setting of the user's takes precedence.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{os.cpu_count() or 1}g")
    return (
        SparkSession.builder.appName("tidegauge")
        .config(map=SESSION_TUNING)
        .getOrCreate()
    )


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    try:
        options.run(_get_spark_session(), options)
    except (IncompleteHistory, MissingTable, NoIndex, NothingToShow) as problem:
        print(problem, file=sys.stderr)
        return 1
    return 0
