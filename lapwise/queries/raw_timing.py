"""Queries over the current season's raw timing feed."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.operators import timing


def race_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Derive race time, position, gap to the leader and interval to the car ahead from raw lap times."""
    data = TimingData(spark, folder)
    return timing.race_gaps(data.timed_feed_laps, data["lap_feed"])


def pit_rejoin_positions(spark: SparkSession, folder: str) -> DataFrame:
    """For each car and lap, project the rejoin position after a pit stop and the cars ahead and behind."""
    return timing.compute_pit_rejoin_positions(
        TimingData(spark, folder).timed_feed_laps
    )


def driven_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Count the laps driven per starter and per race."""
    data = TimingData(spark, folder)
    return timing.count_driven_laps(data.feed_laps, data["starterfields"])


def finishing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each starter's result and status: finished, retired or disqualified."""
    return TimingData(spark, folder).official_results


def running_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each car as running, finished or out, with the reason. Supports races in progress."""
    return TimingData(spark, folder).classification


def fcy_lap_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Derive where each FCY phase starts and ends within a lap, as a fraction of the lap time."""
    data = TimingData(spark, folder)
    return timing.fcy_lap_progress(data.timed_feed_laps, data["fcyphases"])


def fcy_race_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Map each FCY phase to the leader's race progress, including its start and end lap."""
    data = TimingData(spark, folder)
    return timing.compute_fcy_race_progress(data.timed_feed_laps, data["fcyphases"])


def starting_tyre_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the starting tyre age. The top ten on the grid start a dry race with two laps of wear."""
    data = TimingData(spark, folder)
    return timing.compute_starting_tyre_age(data.feed_laps, data["starterfields"])
