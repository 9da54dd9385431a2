"""Streaming queries. Each processes all available feed messages and returns a snapshot of its result table."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.parquet import read_table, require_table
from lapwise.sources.workspace import make_unique_path
from lapwise.streaming import views
from lapwise.streaming.job import LiveJob, read_feed


def stream_current_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of current laps, applying corrections and retractions."""
    return _run_live_job(spark, folder, views.current_laps())


def stream_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each race's leaderboard, with best lap, pit stops and current tyres."""
    return _run_live_job(spark, folder, views.leaderboard())


def stream_stint_models(spark: SparkSession, folder: str) -> DataFrame:
    """Update each driver's stints and degradation models during the race."""
    return _run_live_job(spark, folder, views.stint_models())


def stream_pit_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the time lost in each pit stop as soon as the surrounding laps arrive."""
    return _run_live_job(spark, folder, views.pit_losses())


def stream_plan_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare live laps with each race plan to show which plan a race is following."""
    return _run_live_job(
        spark, folder, views.plan_deviation(read_table(spark, folder, "stint_plans"))
    )


def stream_pace_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor each race's field pace and feed latency in five-minute event-time windows."""
    return _run_live_job(spark, folder, views.pace_windows())


def stream_running_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cars that stop reporting by sessionizing their line crossings into periods of continuous running."""
    return _run_live_job(spark, folder, views.running_spells())


def _run_live_job(spark: SparkSession, folder: str, view: views.LiveView) -> DataFrame:
    messages = read_feed(spark, require_table(spark, folder, "lap_feed"))
    return LiveJob(spark, view, make_unique_path(spark, "live")).catch_up(messages)
