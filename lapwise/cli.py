"""Lap-timing analytics for motor racing. SOURCE is a folder of Parquet tables, as written by 'ingest'."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.errors import LapwiseError, MissingInputError
from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.plans import (
    ingest,
    lap_archive,
    plan_scoring,
    publishing,
    quarantine,
    race_analysis,
    race_loading,
    race_parameters,
    repairs,
    requests,
    season_close,
    tyre_backtest,
)
from lapwise.plans.amendments import LapStore, ModelStore
from lapwise.plans.backfill import SeasonBackfill
from lapwise.queries import catalogue
from lapwise.queries.race_pace import driver_trace
from lapwise.session import build_session
from lapwise.sources import files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.keyed_table import KeyedTable
from lapwise.sources.parquet import require_table, write_table
from lapwise.streaming import views
from lapwise.streaming.job import LiveJob, read_feed

Arguments = argparse.Namespace

_LIVE_VIEWS: dict[str, Callable[[TimingData], views.LiveView]] = {
    "current-laps": lambda data: views.current_laps(),
    "leaderboard": lambda data: views.leaderboard(),
    "stint-models": lambda data: views.stint_models(),
    "pit-losses": lambda data: views.pit_losses(),
    "plan-deviation": lambda data: views.plan_deviation(data["stint_plans"]),
    "pace-windows": lambda data: views.pace_windows(),
    "running-spells": lambda data: views.running_spells(),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        args.run(spark or build_session(args.master), args).show(
            args.show, truncate=args.width
        )
    except LapwiseError as error:
        print(f"lapwise: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land SQLite timing databases as Parquet tables."""
    options = args.lap_buckets, args.seasons, args.fill_absent
    return ingest.profile_columns(
        ingest.ingest_database(spark, args.databases, args.output, *options)
    )


def _load_races(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the laps of one race, or of those that a table of requests asks for, straight from SQLite databases."""
    if args.requests is None:
        laps_df = race_loading.load_race(
            spark, args.databases, args.season, args.location, args.columns
        )
    else:
        requests_df = TimingData(spark, args.requests)["race_requests"]
        laps_df = race_loading.load_requested_races(
            spark, args.databases, requests_df, args.columns
        )
    return write_table(laps_df, args.output, "requested_laps")


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a self-contained SQLite database for each season."""
    return publishing.publish_seasons(
        spark, args.source, args.output, args.seasons
    ).orderBy("season", "table_name")


def _analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the rankings, chart tables and CSV export of every race."""
    return race_analysis.analyse_races(spark, args.source, args.output)


def _analyse_race(spark: SparkSession, args: Arguments) -> DataFrame:
    """Analyse one race, picked by season and location pattern."""
    data = _load_single_race_data(spark, args)
    return requests.analyse_race(data, args.output, args.season, args.location).orderBy(
        "pace_rank"
    )


def _analyse_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Analyse the races that the table race_requests asks for."""
    data = TimingData(spark, args.source)
    return requests.analyse_requests(data, data["race_requests"], args.output).orderBy(
        "request_id", "pace_rank"
    )


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and replay the stints of every drive."""
    return tyre_backtest.backtest_races(spark, args.source, args.output, args.pit_loss)


def _backtest_driver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and replay one drive, picked by season, location pattern and driver code."""
    data = _load_single_race_data(spark, args)
    return requests.backtest_driver(
        data, args.output, args.season, args.location, args.code, args.pit_loss
    )


def _backtest_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and replay the drives that the table race_requests asks for."""
    data = TimingData(spark, args.source)
    return requests.backtest_requests(
        data, data["race_requests"], args.output, args.pit_loss
    ).orderBy("request_id")


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Analyse and backtest what the table race_requests asks for, or one request, adding to earlier results."""
    data = _load_single_race_data(spark, args)
    requests_df = (
        _build_single_request(spark, args, args.code)
        if args.sqlite or args.season is not None
        else data["race_requests"]
    )
    requests.process_requests(data, requests_df, args.output, args.pit_loss)
    return requests.summarize_stored_results(spark, args.output).orderBy("race_id")


def _trace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a driver's lap trace, by default the fastest's, in one race or, without a season or location, in all."""
    if args.season is None and args.location is None and not args.sqlite:
        return write_table(
            driver_trace(spark, args.source, args.code), args.output, "driver_trace"
        )
    data = _load_single_race_data(spark, args)
    request_df = _build_single_request(spark, args, args.code)
    return requests.trace_requests(data, request_df, args.output).orderBy(
        "driver_id", "lap"
    )


def _trace_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the lap traces that the table race_requests asks for."""
    data = TimingData(spark, args.source)
    return requests.trace_requests(data, data["race_requests"], args.output).orderBy(
        "request_id", "driver_id", "lap"
    )


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export every race's clean laps as CSV."""
    return race_analysis.export_clean_laps(TimingData(spark, args.source), args.output)


def _export_parameters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each race's parameters for a simulator as a JSON document."""
    race_ids_df = args.races and create_literal_df(
        spark, [(race_id,) for race_id in args.races], "race_id long"
    )
    return race_parameters.export_parameters(
        spark, args.source, args.output, args.pit_loss, race_ids_df
    )


def _score_plans(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict the laps of every plan in the table stint_plans."""
    return plan_scoring.score_plans(TimingData(spark, args.source), args.output)


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recommend each race's fastest tyre strategy from earlier seasons at its circuit."""
    return plan_scoring.recommend_plans(
        TimingData(spark, args.source), args.output, args.pit_loss
    )


def _close_races(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the timing database that includes the finished races of the table lap_feed."""
    feed_data = TimingData(spark, args.feed or args.source)
    tables = {
        "lap_feed": feed_data["lap_feed"],
        "race_rulings": feed_data.optional("race_rulings"),
    }
    return season_close.archive_finished_races(
        TimingData(spark, args.source, tables), args.output
    ).filter("closed")


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the laps with unreadable times recovered from the race times."""
    return repairs.repair_laps(TimingData(spark, args.source), args.output)


def _prepare_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn the messages in the table lap_feed into archive laps."""
    return lap_archive.prepare_archive(TimingData(spark, args.source), args.output)


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set aside the laps that cleaning drops, with the reason."""
    return (
        quarantine.quarantine_laps(TimingData(spark, args.source), args.output)
        .groupBy("reason")
        .count()
    )


def _amend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the table lap_amendments into the stored laps, and refit the races that it touches."""
    data = TimingData(spark, args.source)
    lap_store = LapStore(spark, args.output)
    model_store = ModelStore(spark, args.output)
    amendments_df = data["lap_amendments"]
    lap_store.initialise(data["laps"])
    model_store.initialise(data)
    lap_store.merge(amendments_df)
    model_store.refresh(data.with_tables(laps=lap_store.laps()), amendments_df)
    return model_store.models().filter("refreshed")


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill the backtest table season by season, carrying on where an earlier run stopped."""
    backfill = SeasonBackfill(TimingData(spark, args.source), args.output)
    backfill.run(args.max_seasons)
    return backfill.summary().orderBy("season")


def _live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a result table up to date as files arrive in the table lap_feed."""
    job = LiveJob(
        spark, _LIVE_VIEWS[args.view](TimingData(spark, args.source)), args.output
    )
    messages_df = read_feed(
        spark, require_table(spark, args.source, "lap_feed"), args.files_per_batch
    )
    if args.every is None:
        return job.catch_up(messages_df)
    job.start(messages_df, processingTime=f"{args.every} seconds").awaitTermination()
    return job.result()


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fold the changes of every keyed table in a folder, and list the data folders that are no longer read."""
    paths = [
        files.join(args.folder, name) for name in files.list_names(spark, args.folder)
    ]
    tables = [
        KeyedTable.open(spark, path)
        for path in paths
        if files.is_folder(spark, files.join(path, "versions"))
    ]
    if not tables:
        raise MissingInputError(f"{args.folder} holds no keyed table")
    for table in tables:
        table.compact()
    return create_literal_df(
        spark,
        [(path,) for table in tables for path in table.unused_folders()],
        "unused string",
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made report and write it as a table."""
    return write_table(
        catalogue()[args.name](spark, args.source), args.output, args.name
    )


def _load_single_race_data(spark: SparkSession, args: Arguments) -> TimingData:
    if not args.sqlite:
        return TimingData(spark, args.source)
    return race_loading.load_requested_data(
        spark, [args.source], _build_single_request(spark, args)
    )


def _build_single_request(
    spark: SparkSession, args: Arguments, driver_code: str | None = None
) -> DataFrame:
    season = requests.DEFAULT_SEASON if args.season is None else args.season
    return requests.create_single_request(spark, season, args.location, driver_code)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapwise", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; by default that of spark-submit",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.set_defaults(width=40)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, source_arg: str = "source", **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(source_arg, metavar=source_arg.upper(), **kwargs)
        subparser.add_argument(
            "output", metavar="OUTPUT", help="folder for the results"
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_cmd = add_command(
        "ingest",
        _ingest,
        "databases",
        nargs="+",
        help="SQLite files, or folders of them",
    )
    ingest_cmd.add_argument(
        "--lap-buckets",
        type=int,
        help="store laps by drive, which spares later jobs their shuffle",
    )
    ingest_cmd.add_argument(
        "--seasons", type=int, nargs="+", help="fetch only these; by default, all"
    )
    ingest_cmd.add_argument(
        "--fill-absent",
        action="store_true",
        help="read the columns that an older file lacks as null",
    )
    load_cmd = add_command(
        "load-races",
        _load_races,
        "databases",
        nargs="+",
        help="SQLite files, or folders of them",
    )
    load_cmd.add_argument(
        "--requests", metavar="FOLDER", help="folder of the table race_requests"
    )
    load_cmd.add_argument(
        "--columns", nargs="+", metavar="NAME", help="fetch only these"
    )
    add_command("publish", _publish).add_argument(
        "--seasons", type=int, nargs="+", help="by default, all"
    )
    add_command("analyse", _analyse)
    analyse_race_cmd = add_command("analyse-race", _analyse_race)
    add_command("analyse-requests", _analyse_requests)
    backtest_cmd = add_command("backtest", _backtest)
    backtest_driver_cmd = add_command("backtest-driver", _backtest_driver)
    backtest_requests_cmd = add_command("backtest-requests", _backtest_requests)
    serve_cmd = add_command("serve", _serve)
    trace_cmd = add_command("trace", _trace)
    for cmd in (analyse_race_cmd, backtest_driver_cmd, serve_cmd, trace_cmd):
        cmd.add_argument(
            "--sqlite",
            action="store_true",
            help="take one race from the SQLite file or folder SOURCE",
        )
    for cmd in (analyse_race_cmd, backtest_driver_cmd, load_cmd):
        cmd.add_argument("--season", type=int, default=requests.DEFAULT_SEASON)
        cmd.add_argument(
            "--location",
            default=requests.DEFAULT_LOCATION,
            help="pattern with %% and _",
        )
    backtest_driver_cmd.add_argument(
        "--code", required=True, help="the driver's initials"
    )
    for cmd in (serve_cmd, trace_cmd):
        cmd.add_argument("--season", type=int)
        cmd.add_argument("--location", help="pattern with %% and _")
        cmd.add_argument("--code", help="the driver's initials")
    add_command("trace-requests", _trace_requests)
    export_parameters_cmd = add_command("export-parameters", _export_parameters)
    export_parameters_cmd.add_argument(
        "--races", type=int, nargs="+", metavar="ID", help="by default, all"
    )
    for cmd in (
        backtest_cmd,
        backtest_driver_cmd,
        backtest_requests_cmd,
        serve_cmd,
        export_parameters_cmd,
        add_command("recommend", _recommend),
    ):
        cmd.add_argument(
            "--pit-loss",
            type=float,
            default=DEFAULT_PIT_LOSS_S,
            help="seconds per unrecorded stop",
        )

    add_command("export", _export)
    add_command("score-plans", _score_plans)
    add_command("prepare-archive", _prepare_archive)
    add_command("close-races", _close_races).add_argument(
        "--feed", help="folder of lap_feed and race_rulings"
    )
    add_command("repair", _repair)
    add_command("quarantine", _quarantine)
    add_command("amend", _amend)
    add_command("backfill", _backfill).add_argument(
        "--max-seasons", type=int, help="stop after this many"
    )

    live_cmd = add_command("live", _live)
    live_cmd.add_argument("--view", required=True, choices=_LIVE_VIEWS)
    live_cmd.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )
    live_cmd.add_argument("--files-per-batch", type=int)

    compact_cmd = subparsers.add_parser(
        "compact", help=_compact.__doc__, description=_compact.__doc__
    )
    compact_cmd.add_argument(
        "folder",
        metavar="FOLDER",
        help="the output folder of a job that is not running",
    )
    compact_cmd.set_defaults(run=_compact, width=0)

    reports = catalogue()
    query_cmd = add_command("query", _query)
    query_cmd.add_argument("--name", required=True, choices=reports, metavar="REPORT")
    query_cmd.epilog = "reports:\n" + "\n".join(
        f"  {name:27}{inspect.getdoc(report).splitlines()[0]}"
        for name, report in sorted(reports.items())
    )
    return parser
