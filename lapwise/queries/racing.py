"""Queries for on-track battles and historical results."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.operators import coverage, racecraft, results, teammates


def overtake_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each driver overtook and was overtaken on track in each race."""
    return racecraft.overtake_counts(
        racecraft.get_lap_positions(TimingData(spark, folder)["laps"])
    )


def lead_spells(spark: SparkSession, folder: str) -> DataFrame:
    """List each race's leaders and the lap ranges they led."""
    return racecraft.find_lead_spells(TimingData(spark, folder)["laps"])


def close_battles(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive laps within a second of the same car, where traffic rather than tyres limits pace."""
    return racecraft.close_battles(
        racecraft.get_lap_positions(TimingData(spark, folder)["laps"])
    )


def undercut_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pit stops made just before the car ahead pitted, and flag whether the undercut succeeded."""
    return racecraft.find_undercut_attempts(
        racecraft.get_lap_positions(TimingData(spark, folder)["laps"])
    )


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compare teammates per season by grid position, result and race pace."""
    data = TimingData(spark, folder)
    return teammates.compare_teammates(
        data["starterfields"], data.racing_pace, data["races"]
    )


def teammate_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group drivers into connected components of the teammate graph."""
    return teammates.find_teammate_networks(TimingData(spark, folder)["starterfields"])


def grid_slot_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate first-lap loss, retirements, wins and mean result by grid position."""
    data = TimingData(spark, folder)
    return results.aggregate_grid_slot_outcomes(data["starterfields"], data.tagged_laps)


def driver_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's race pace with their previous five races and their career to date."""
    data = TimingData(spark, folder)
    return results.driver_form(data.racing_pace, data["races"])


def circuit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each circuit's race lap record."""
    data = TimingData(spark, folder)
    return results.find_circuit_records(
        data.per_drive(results.best_laps), data["races"]
    )


def engine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare engine manufacturers by retirements per start and per distance raced."""
    data = TimingData(spark, folder)
    return results.compute_engine_reliability(data["starterfields"], data["races"])


def approx_lap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lap time quantiles per circuit and compound over the whole archive."""
    return coverage.estimate_lap_time_quantiles(TimingData(spark, folder).clean_laps)


def approx_distinct_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct driver and drive counts by season and circuit, by season, and overall."""
    return coverage.compute_archive_coverage(TimingData(spark, folder).driver_totals)
