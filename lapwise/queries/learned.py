"""Model-based queries: ratings, robust regression, forecasting and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.keys import DRIVE_KEY
from lapwise.models import (
    anomalies,
    compounds,
    lap_times,
    pit_stops,
    podiums,
    ratings,
    retirements,
    robust_fit,
    stint_types,
    yellow_laps,
)


def teammate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate drivers by their results against teammates to control for car performance."""
    return ratings.fit_teammate_ratings(TimingData(spark, folder)["starterfields"])


def driver_race_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose pace into driver effects and race effects."""
    return ratings.fit_driver_race_effects(TimingData(spark, folder).racing_pace)


def robust_stint_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear degradation model to each stint, down-weighting slow laps instead of dropping them."""
    return robust_fit.fit_robust_stint_models(TimingData(spark, folder).stint_laps)


def degradation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each compound's mean degradation rate."""
    return stint_types.bootstrap_degradation_intervals(
        TimingData(spark, folder).reliable_stints
    )


def similar_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stint's three nearest neighbours among earlier stints with the same circuit and compound."""
    data = TimingData(spark, folder)
    return stint_types.find_similar_stints(data.reliable_stints, data["races"])


def stint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stints into six clusters by length and degradation rate."""
    return stint_types.cluster_stints(TimingData(spark, folder).reliable_stints)


def lap_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 2019 racing lap times from qualifying, circuit and tyre features."""
    data = TimingData(spark, folder)
    return lap_times.forecast_lap_times(
        data.green_laps, data["races"], data["qualifyings"]
    )


def pit_stop_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each 2019 lap ends in a pit stop."""
    data = TimingData(spark, folder)
    return pit_stops.forecast_pit_stops(
        data.clean_laps_with(
            *pit_stops.build_race_context(data["races"], data["fcyphases"])
        )
    )


def podium_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each 2019 driver's probability of a podium finish after every lap."""
    data = TimingData(spark, folder)
    context = podiums.starter_context(
        data["races"], data["starterfields"], data["qualifyings"]
    )
    return podiums.podium_forecast(data.clean_laps_with(*context))


def yellow_phase_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect 2019 laps run under a safety car or virtual safety car, using only lap times."""
    data = TimingData(spark, folder)
    return yellow_laps.detect_yellow_laps(data.clean_laps, data["fcyphases"])


def unrecorded_yellow_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate yellow phases from lap times for races with no recorded phases."""
    data = TimingData(spark, folder)
    return yellow_laps.detect_unrecorded_phases(data.clean_laps, data["fcyphases"])


def retirement_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the retirement probability of each 2019 starter."""
    data = TimingData(spark, folder)
    return retirements.predict_retirement_risk(
        data["starterfields"], data["races"], data["retirements"]
    )


def missing_compound_guess(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the compound for stints where it is missing, and for 2019 stints as validation."""
    data = TimingData(spark, folder)
    return compounds.predict_missing_compounds(data.reliable_stints, data["races"])


def unusual_drives(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalous drives whose lap traces suggest damage or timing faults."""
    return anomalies.detect_anomalous_drives(TimingData(spark, folder).tagged_laps)


def unusual_guest_drives(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalies in unreviewed guest-car drives, scoring them together with the rest of the field."""
    data = TimingData(spark, folder)
    guest_laps = data["guest_laps"]
    combined_data = data.with_tables(
        laps=data["laps"].unionByName(guest_laps, allowMissingColumns=True)
    )
    return anomalies.detect_anomalous_drives(combined_data.tagged_laps).join(
        guest_laps.select(*DRIVE_KEY).distinct(), DRIVE_KEY, "left_semi"
    )
