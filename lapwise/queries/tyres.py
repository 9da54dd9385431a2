"""Tyre degradation, strategy and pit stop queries across the archive."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.operators import repairs, stints, strategy, wear, yellows


def compound_degradation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degradation rate per compound, circuit and season."""
    data = TimingData(spark, folder)
    return wear.compute_compound_degradation(data.reliable_stints, data["races"])


def tyre_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pace loss per compound and tyre age, without assuming linear degradation."""
    return wear.compute_tyre_age_curve(
        yellows.green_laps(stints.number_stints(TimingData(spark, folder).tagged_laps))
    )


def stint_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate stint survival per compound, treating stints that end without a pit stop as censored."""
    return wear.estimate_stint_survival(TimingData(spark, folder).fitted_stints)


def tyre_cliffs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lap with the largest change in degradation rate in each long stint."""
    return wear.tyre_cliffs(
        stints.filter_pace_laps(TimingData(spark, folder).indexed_laps)
    )


def fuel_and_tyre_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each race's pace trend into tyre age and fuel burn effects."""
    return wear.fit_fuel_and_tyre_effects(TimingData(spark, folder).green_laps)


def race_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate finishers' results by race and tyre strategy."""
    data = TimingData(spark, folder)
    return strategy.aggregate_strategy_results(
        strategy.get_drive_strategies(data.stint_laps), data["starterfields"]
    )


def approx_common_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent tyre strategies in each season."""
    data = TimingData(spark, folder)
    return strategy.find_common_strategies(
        strategy.get_drive_strategies(data.stint_laps), data["races"]
    )


def best_pit_lap(spark: SparkSession, folder: str) -> DataFrame:
    """For each actual pit stop, find the optimal stint length according to the fitted models."""
    return strategy.best_pit_lap(TimingData(spark, folder).fitted_stints)


def circuit_pit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pit loss at each circuit and compare it with the fixed default."""
    data = TimingData(spark, folder)
    return strategy.estimate_circuit_pit_loss(data.tagged_laps, data["races"])


def team_pit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each season's pit crews by stop duration, adjusted for pit lane length."""
    data = TimingData(spark, folder)
    return strategy.rank_pit_crews(data.clean_laps, data["starterfields"])


def unrecorded_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find tyre changes with a missing pit stop duration and estimate it from the in-lap and out-lap."""
    return repairs.estimate_unrecorded_pit_stops(TimingData(spark, folder).tagged_laps)
