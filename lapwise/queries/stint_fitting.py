"""Stint detection and degradation model queries, including intermediate steps for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.keys import LAP_KEY, STINT_KEY
from lapwise.operators import stints as ops

_DRIVER_LAP_KEY = (*LAP_KEY, "driver_id")


def pit_loss_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth lap times with a centred five-lap rolling median and estimate the time lost on pit laps."""
    smoothed_laps = ops.estimate_pit_losses(TimingData(spark, folder).clean_laps)
    return smoothed_laps.select(
        *_DRIVER_LAP_KEY, "lap_time_s", "is_pit", "rolling_med", "pit_loss_est_s"
    )


def stint_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Label each clean lap with its stint number."""
    stint_laps = TimingData(spark, folder).stint_laps
    return stint_laps.select(
        *_DRIVER_LAP_KEY, "compound", "tireage", "is_pit", "new_stint", "stint_no"
    )


def stint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each stint: compound, lap range, mean pace and the pit stop that ends it."""
    data = TimingData(spark, folder)
    return ops.stint_summary(_build_fitted_stints(data), data["races"])


def pace_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Select and index the laps that are representative of each stint's pace."""
    return ops.filter_pace_laps(TimingData(spark, folder).indexed_laps)


def stint_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear degradation model, including pit loss, to each stint."""
    return ops.stint_models(TimingData(spark, folder).fitted_stints)


def rolling_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling median lap times for each race and driver."""
    return pit_loss_estimates(spark, folder).select(*_DRIVER_LAP_KEY, "rolling_med")


def pit_loss_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pit stop's recorded duration and estimated time loss."""
    smoothed_laps = ops.estimate_pit_losses(TimingData(spark, folder).clean_laps)
    return smoothed_laps.filter("is_pit").select(
        *_DRIVER_LAP_KEY, "pitstopduration", "pit_loss_est_s"
    )


def previous_lap_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous lap's compound, tyre age and pit flag, which are used to detect stint starts."""
    lagged_laps = ops.with_previous_lap(TimingData(spark, folder).clean_laps)
    return lagged_laps.select(
        *_DRIVER_LAP_KEY, "previous_compound", "previous_tireage", "after_pit"
    )


def stint_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """List the first lap of each stint and whether it follows a recorded pit stop."""
    flagged_laps = ops.mark_stint_starts(TimingData(spark, folder).clean_laps)
    return flagged_laps.filter("new_stint").select(
        *_DRIVER_LAP_KEY, "compound", "tireage", "after_pit"
    )


def stint_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's median lap time, the baseline for filtering out slow laps."""
    laps = ops.with_stint_median(TimingData(spark, folder).stint_laps)
    return laps.filter("new_stint").select(*STINT_KEY, "stint_median_s")


def fit_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lap's number within its stint and its fit index, which is null for excluded laps."""
    return TimingData(spark, folder).indexed_laps.select(
        *_DRIVER_LAP_KEY, "stint_no", "stint_lap", "fit_index"
    )


def stint_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's least-squares coefficients and the number of laps fitted."""
    return TimingData(spark, folder).fitted_stints.select(
        *STINT_KEY, "fit_laps", "base_pace", "deg_rate"
    )


def modal_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's most frequent compound."""
    return ops.get_modal_compound(TimingData(spark, folder).stint_laps)


def last_stint_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the final stint per race and driver."""
    return TimingData(spark, folder).fitted_stints.select(*STINT_KEY, "is_last")


def compare_stint_pit_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's recorded pit stop duration and modelled pit loss."""
    return TimingData(spark, folder).fitted_stints.select(
        *STINT_KEY, "pitstopduration", "pit_loss"
    )


def stint_end_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last lap of each stint with its pit stop columns."""
    end_laps = TimingData(spark, folder).stint_laps.filter("ends_stint")
    return end_laps.select(
        *STINT_KEY,
        F.col("lap").alias("pit_lap"),
        "is_pit",
        "pitstopduration",
        "nextcompound"
    )


def stints_with_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stint's lap range and the pit stop that ends it, if any."""
    return _build_fitted_stints(TimingData(spark, folder)).select(
        *STINT_KEY,
        "start_lap",
        "end_lap",
        "ends_in_pit",
        "pitstopduration",
        "pit_loss_est_s",
        "nextcompound"
    )


def stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stint summary ordered by race, driver code and stint number."""
    return stint_summary(spark, folder).orderBy(
        "race_id", "driver_code", "driver_id", "stint_no"
    )


def laps_in_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Range-join clean laps to stints, as when joining against a stored stint table."""
    data = TimingData(spark, folder)
    joined_laps = ops.join_laps_to_stints(
        data.clean_laps, ops.get_stint_ranges(data.stint_laps)
    )
    return joined_laps.select(*_DRIVER_LAP_KEY, "stint_no", "lap_time_s")


def _build_fitted_stints(data: TimingData) -> DataFrame:
    return ops.fit_stints(
        ops.index_pace_laps(ops.number_stints(ops.estimate_pit_losses(data.clean_laps)))
    )
