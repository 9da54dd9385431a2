"""Run the race analysis or tyre backtest for user requests, each specifying a season, location pattern and driver.

Batch functions report a ``status`` per request and continue past unresolved ones; single-request functions raise
instead. Both read only the laps of the selected races. Results go to a :mod:`~lapwise.sources.result_store`, so
multiple runs can share a folder: each overwrites only its own races and drives.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import EmptySelectionError
from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.keys import DRIVE_KEY, LAP_ORDER
from lapwise.operators import pace
from lapwise.operators.laps import select_driver_details, filter_laps_by_driver
from lapwise.operators.races import pick_race
from lapwise.plans.race_analysis import upsert_analysis
from lapwise.plans.tyre_backtest import upsert_backtest
from lapwise.scaling.joins import resolve_race_scope
from lapwise.sources import files, lap_csv
from lapwise.sources.constants import create_literal_df
from lapwise.sources.result_store import read_results, replace_results
from lapwise.sources.schemas import SCHEMAS
from lapwise.sources.workspace import materialize

DEFAULT_SEASON = 2019
DEFAULT_LOCATION = "%Marina%"

_MAX_WARNINGS = 20

logger = logging.getLogger(__name__)


def analyse_requests(data: TimingData, requests: DataFrame, output: str) -> DataFrame:
    """Analyse each requested race and return its fastest drivers.

    A request with no race or no laps yields one row with ``pace_rank`` 0.
    """
    resolved_requests = _resolve_races(data, requests).drop("driver_code")
    upsert_analysis(data, resolved_requests, output)
    ranking = read_results(data.spark, output, "fastest_drivers")
    status = (
        F.when(F.isnull("race_id"), "no_races")
        .when(F.isnull("pace_rank"), "no_laps")
        .otherwise("ok")
    )
    return resolved_requests.join(ranking, "race_id", "left").select(
        "request_id",
        F.coalesce("pace_rank", F.lit(0)).alias("pace_rank"),
        status.alias("status"),
        *("race_id", "matched", "driver_id", "driver_code", "mean_lap_s"),
    )


def backtest_requests(
    data: TimingData,
    requests: DataFrame,
    output: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
) -> DataFrame:
    """Backtest each requested drive and return its prediction error. Drivers who share a code get separate rows."""
    resolved_requests = _resolve_races(data, requests)
    scoped_data = data.within(resolve_race_scope(resolved_requests), "laps", "races")
    laps = scoped_data.clean_laps
    totals = upsert_backtest(
        laps,
        scoped_data["races"],
        _get_distinct_drives(data, resolved_requests),
        output,
        default_pit_loss_s,
    )
    status = (
        F.when(F.isnull("race_id"), "no_races")
        .when(F.isnull("has_laps"), "no_laps")
        .when(F.isnull("driver_id"), "no_driver")
        .otherwise("ok")
    )
    return (
        resolved_requests.join(
            laps.select("race_id", F.lit(True).alias("has_laps")).distinct(),
            "race_id",
            "left",
        )
        .join(totals, ["race_id", "driver_code"], "left")
        .select(
            *("request_id", "driver_id", status.alias("status"), "race_id", "matched"),
            *("stints", "actual_total_s", "pred_total_s", "diff_s", "diff_pct"),
        )
    )


def trace_requests(data: TimingData, requests: DataFrame, output: str) -> DataFrame:
    """Write lap traces for the requested drives to the ``requested_traces`` table and return each request's laps.

    A request without a driver code defaults to the race's fastest driver. One with no matching laps logs a warning
    and yields no rows.
    """
    resolved_requests = _resolve_races(data, requests)
    scoped_data = data.within(
        resolve_race_scope(resolved_requests), "laps", "races", "fcyphases"
    )
    fastest_drives = pace.fastest_drivers(scoped_data.driver_totals, top=1).select(
        *DRIVE_KEY
    )
    default_drives = resolved_requests.filter(F.isnull("driver_code")).join(
        fastest_drives, "race_id"
    )
    requested_drives = materialize(
        _resolve_drives(data, resolved_requests)
        .unionByName(default_drives)
        .select("request_id", "matched", *DRIVE_KEY)
    )
    drives = requested_drives.select(*DRIVE_KEY).distinct()
    traces = pace.build_lap_trace(
        scoped_data.clean_laps.join(drives, DRIVE_KEY, "left_semi"),
        scoped_data["fcyphases"],
    )
    (stored_traces,) = replace_results(
        {"requested_traces": traces}, output, drives
    ).values()
    report = requested_drives.join(stored_traces, DRIVE_KEY).select(
        "request_id",
        "race_id",
        "matched",
        "driver_id",
        "driver_code",
        *LAP_ORDER,
        "lap_time_s",
        "is_pit",
        "fcy_types",
    )
    requests_without_laps = resolved_requests.join(
        report, "request_id", "left_anti"
    ).select("request_id", "driver_code", "season")
    _log_request_warnings(
        requests_without_laps,
        "request %s: no laps were found for the driver %r in the chosen race of %s",
    )
    return report


def process_requests(
    data: TimingData,
    requests: DataFrame,
    output: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
) -> None:
    """Analyse the race and backtest the drive for each request. See :func:`summarize_stored_results` for the output."""
    resolved_requests = _resolve_races(data, requests)

    def backtest_drives(scoped_data: TimingData, laps: DataFrame) -> None:
        upsert_backtest(
            laps,
            scoped_data["races"],
            _get_distinct_drives(data, resolved_requests),
            output,
            default_pit_loss_s,
        )

    upsert_analysis(data, resolved_requests, output, alongside=[backtest_drives])


def summarize_stored_results(spark: SparkSession, output: str) -> DataFrame:
    """Return the row counts of the result tables in ``output`` for each analysed race."""
    read_result_table = partial(read_results, spark, output)
    tables = {
        "exported_laps": lap_csv.read_laps(
            spark, files.join(output, lap_csv.EXPORT_FOLDER)
        ),
        "preview_laps": read_result_table("lap_preview"),
        "trace_laps": read_result_table("driver_trace"),
        "drives": read_result_table("backtest_totals"),
        "stints": read_result_table("stint_models"),
        "compared_laps": read_result_table("actual_vs_predicted"),
    }
    tagged_dfs = (
        df.select("race_id", F.lit(name).alias("counted"))
        for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("counted") == name).alias(name) for name in tables)
    races = read_result_table("race_summary").select(
        "race_id", "race_tag", "fastest_driver_id"
    )
    races = races.join(
        reduce(DataFrame.union, tagged_dfs).groupBy("race_id").agg(*count_exprs),
        "race_id",
        "left",
    )
    return races.fillna(0, list(tables)).select(
        *("race_id", "race_tag", "exported_laps", "preview_laps", "trace_laps"),
        *("fastest_driver_id", "drives", "stints", "compared_laps"),
    )


def create_single_request(
    spark: SparkSession, season: int, location_like: str | None, driver_code: str | None
) -> DataFrame:
    """Create a single-row requests DataFrame."""
    return create_literal_df(
        spark, [(1, season, location_like, driver_code)], SCHEMAS["race_requests"]
    )


def log_fallback_warnings(resolved_requests: DataFrame) -> None:
    """Warn about requests that fell back to the season's first race because their location pattern had no match."""
    is_fallback = (
        ~F.col("matched")
        & (F.col("location_like") != "")
        & F.col("race_id").isNotNull()
    )
    fallbacks = resolved_requests.filter(is_fallback).select(
        "request_id", "season", "location_like"
    )
    _log_request_warnings(
        fallbacks,
        "request %s: no race of %s matches %r, so the season's first race is used",
    )


def analyse_race(
    data: TimingData,
    output: str,
    season: int = DEFAULT_SEASON,
    location_like: str | None = DEFAULT_LOCATION,
) -> DataFrame:
    """Run :func:`analyse_requests` for one request. Raises :class:`EmptySelectionError` if it selects no laps."""
    return analyse_requests(
        data, _create_validated_request(data, season, location_like), output
    )


def backtest_driver(
    data: TimingData,
    output: str,
    season: int,
    location_like: str | None,
    driver_code: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
) -> DataFrame:
    """Run :func:`backtest_requests` for one request. Raises :class:`EmptySelectionError` if it selects no laps."""
    request = _create_validated_request(data, season, location_like, driver_code)
    return backtest_requests(data, request, output, default_pit_loss_s)


def _create_validated_request(
    data: TimingData,
    season: int,
    location_like: str | None,
    driver_code: str | None = None,
) -> DataFrame:
    """Create a single-row requests DataFrame, validated up front so an invalid request cannot alter existing output."""
    request = create_single_request(data.spark, season, location_like, driver_code)
    race_id = pick_race(request, data["races"]).first().race_id
    if race_id is None:
        raise EmptySelectionError(f"season {season} has no races")
    laps = data.clean_laps.filter(F.col("race_id") == race_id)
    if laps.isEmpty():
        raise EmptySelectionError(f"race {race_id} has no usable laps")
    if driver_code is not None and filter_laps_by_driver(laps, driver_code).isEmpty():
        raise EmptySelectionError(
            f"nobody with the code {driver_code!r} has laps in race {race_id}"
        )
    return request


def _resolve_races(data: TimingData, requests: DataFrame) -> DataFrame:
    resolved_requests = materialize(pick_race(requests, data["races"]))
    log_fallback_warnings(resolved_requests)
    return resolved_requests


def _resolve_drives(data: TimingData, resolved_requests: DataFrame) -> DataFrame:
    """Join each resolved request to every ``driver_id`` with its driver code, even those with no laps in the race."""
    return resolved_requests.dropna(subset="race_id").join(
        select_driver_details(data["drivers"]).drop("driver_name"), "driver_code"
    )


def _get_distinct_drives(data: TimingData, resolved_requests: DataFrame) -> DataFrame:
    return materialize(
        _resolve_drives(data, resolved_requests).select(*DRIVE_KEY).distinct()
    )


def _log_request_warnings(requests: DataFrame, message: str) -> None:
    """Log ``message`` formatted with each request's column values, for up to ``_MAX_WARNINGS`` requests."""
    first_rows = requests.orderBy("request_id").take(_MAX_WARNINGS + 1)
    for request in first_rows[:_MAX_WARNINGS]:
        logger.warning(message, *request)
    if len(first_rows) > _MAX_WARNINGS:
        logger.warning("the same goes for further requests")
