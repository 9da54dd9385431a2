"""Whole jobs. Each writes to a new folder under ``spark.checkpoint.dir`` and returns what it stored.

To keep the output, call the job in :mod:`lapwise.plans` or its command with a folder of your own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.keys import STINT_KEY, STORED_LAP_KEY
from lapwise.operators.amendments import amend
from lapwise.plans import (
    lap_archive,
    plan_scoring,
    publishing,
    quarantine,
    race_parameters,
    repairs,
    requests,
    season_close,
    tyre_backtest,
)
from lapwise.plans import race_analysis as analysis
from lapwise.plans.amendments import LapStore, ModelStore
from lapwise.plans.backfill import SeasonBackfill
from lapwise.sources.workspace import make_unique_path


def race_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse every race, write its chart tables and CSV export, and return one summary row per race."""
    return analysis.analyse_races(
        spark, folder, make_unique_path(spark, "race-analysis")
    )


def export_clean_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Export every race's clean laps as CSV and read the files back."""
    return analysis.export_clean_laps(
        TimingData(spark, folder), make_unique_path(spark, "export")
    )


def export_race_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Export each race's simulator parameters as JSON and predict each drive's race time from the exported documents."""
    return race_parameters.export_parameters(
        spark, folder, make_unique_path(spark, "parameters")
    )


def publish_season_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Write a self-contained SQLite database for each season and return row and null counts for its tables."""
    return publishing.publish_seasons(spark, folder, make_unique_path(spark, "seasons"))


def tyre_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Write each drive's stints, models and lap comparisons, and return its prediction error."""
    return tyre_backtest.backtest_races(
        spark, folder, make_unique_path(spark, "backtest")
    )


def requested_race_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse each requested race and return its fastest drivers."""
    data = TimingData(spark, folder)
    return requests.analyse_requests(
        data, data["race_requests"], make_unique_path(spark, "requested-analysis")
    )


def requested_driver_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each requested drive and return its prediction error."""
    data = TimingData(spark, folder)
    return requests.backtest_requests(
        data, data["race_requests"], make_unique_path(spark, "requested-backtest")
    )


def requested_driver_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lap trace of each requested drive, including pit stops and yellow phases."""
    data = TimingData(spark, folder)
    return requests.trace_requests(
        data, data["race_requests"], make_unique_path(spark, "requested-traces")
    )


def accumulate_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Process the requests in two batches into one folder, rerun the first, and return stored row counts per race."""
    data = TimingData(spark, folder)
    output = make_unique_path(spark, "results")
    for batch_id in (0, 1, 0):
        requests.process_requests(
            data,
            data["race_requests"].filter(F.pmod("request_id", F.lit(2)) == batch_id),
            output,
        )
    return requests.summarize_stored_results(spark, output)


def archive_finished_races(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current season's finished races into a copy of the timing database and return a per-race summary."""
    return season_close.archive_finished_races(
        TimingData(spark, folder), make_unique_path(spark, "database")
    )


def repair_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Recover unparseable and missing lap times from the stored race times."""
    return repairs.repair_laps(
        TimingData(spark, folder), make_unique_path(spark, "repairs")
    ).drop("old_laptime")


def recommend_race_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the fastest compounds and stint lengths for each race, based on earlier seasons at its circuit."""
    return plan_scoring.recommend_plans(
        TimingData(spark, folder), make_unique_path(spark, "recommendations")
    )


def prepare_lap_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Convert feed messages to archive laps with positions, gaps, tyre ages and yellow-phase progress."""
    return lap_archive.prepare_archive(
        TimingData(spark, folder), make_unique_path(spark, "lap-archive")
    )


def score_stint_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Predict lap times and cumulative race time for each user-defined stint plan."""
    return plan_scoring.score_plans(
        TimingData(spark, folder), make_unique_path(spark, "plans")
    )


def quarantine_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every lap dropped by cleaning, with its rejection reason."""
    rejected_laps = quarantine.quarantine_laps(
        TimingData(spark, folder), make_unique_path(spark, "quarantine")
    )
    return rejected_laps.select(*STORED_LAP_KEY, "driver_id", "laptime", "reason")


def apply_lap_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all amendments into a stored copy of the laps."""
    data = TimingData(spark, folder)
    store = LapStore(spark, make_unique_path(spark, "lap-store"))
    store.initialise(data["laps"])
    store.merge(data["lap_amendments"])
    return store.laps().select(
        *STORED_LAP_KEY,
        "driver_id",
        "laptime",
        "racetime",
        "compound",
        "tireage",
        "pitstopduration",
        "amend_id"
    )


def refresh_amended_races(spark: SparkSession, folder: str) -> DataFrame:
    """Store the stint models of all races, then refit only the races affected by amendments."""
    data = TimingData(spark, folder)
    store = ModelStore(spark, make_unique_path(spark, "model-store"))
    amendments = data["lap_amendments"]
    store.initialise(data)
    store.refresh(data.with_tables(laps=amend(data["laps"], amendments)), amendments)
    return store.models().select(
        *STINT_KEY,
        "compound",
        "total_laps",
        "base_pace",
        "deg_rate",
        "pit_loss",
        "refreshed"
    )


def resume_season_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted season backfill, resume it, and return the stored totals per season.

    The first run stops at the worst-case point, after a season is written but before it is recorded as complete.
    A second run finishes the backfill.
    """
    data = TimingData(spark, folder)
    output = make_unique_path(spark, "backfill")
    interrupted_backfill = SeasonBackfill(data, output)
    first_run_seasons = interrupted_backfill.seasons[
        : len(interrupted_backfill.seasons) // 2 + 1
    ]
    for season in interrupted_backfill.write_each(first_run_seasons):
        if season != first_run_seasons[-1]:
            interrupted_backfill.record(season)
    resumed_backfill = SeasonBackfill(data, output)
    resumed_backfill.run()
    return resumed_backfill.summary()
