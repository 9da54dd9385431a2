"""Race pace and full-course yellow (FCY) queries."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.keys import DRIVE_KEY, LAP_KEY
from lapwise.operators import laps, pace, yellows
from lapwise.sources.workspace import materialize


def driver_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first lap, last lap and total clean lap time per race and driver."""
    return TimingData(spark, folder).driver_totals.select(
        *DRIVE_KEY, "driver_code", "first_lap", "last_lap", "total_s"
    )


def driver_mean_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean clean lap time per race and driver."""
    return TimingData(spark, folder).driver_totals.select(
        *DRIVE_KEY, "driver_code", "laps", "mean_lap_s"
    )


def driver_race_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Join each starter's grid position and result to their mean lap, best lap and total time."""
    data = TimingData(spark, folder)
    return pace.join_starter_pace(data["starterfields"], data.driver_totals)


def fastest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the four fastest drivers in each race by mean lap time."""
    return pace.fastest_drivers(TimingData(spark, folder).driver_totals)


def fastest_driver_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lap traces of each race's four fastest drivers."""
    return pace.fastest_driver_laps(
        TimingData(spark, folder).clean_laps,
        materialize(fastest_drivers(spark, folder)),
    )


def driver_trace(
    spark: SparkSession, folder: str, driver_code: str | None = None
) -> DataFrame:
    """Return a driver's lap trace with pit stops and FCY phases, defaulting to each race's fastest driver."""
    data = TimingData(spark, folder)
    if driver_code is None:
        driver_laps = pace.select_fastest_driver_laps(
            data.clean_laps, materialize(fastest_drivers(spark, folder))
        )
    else:
        driver_laps = laps.filter_laps_by_driver(data.clean_laps, driver_code)
    return pace.build_lap_trace(driver_laps, data["fcyphases"])


def lap_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return lap time box plot statistics per race and driver, excluding the opening laps."""
    return pace.lap_time_distribution(
        pace.mark_outliers(TimingData(spark, folder).clean_laps)
    )


def lap_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List the laps outside the box plot whiskers for their race and driver."""
    return pace.lap_time_outliers(
        pace.mark_outliers(TimingData(spark, folder).clean_laps)
    )


def green_flag_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each race's drivers by race pace, excluding opening laps, pit stops and FCY phases."""
    return pace.rank_racing_pace(TimingData(spark, folder).racing_pace)


def qualifying_vs_race(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's best qualifying lap with the fastest qualifier's and with their own race pace."""
    data = TimingData(spark, folder)
    return pace.compare_qualifying_to_race(data["qualifyings"], data.racing_pace)


def fcy_phases(spark: SparkSession, folder: str) -> DataFrame:
    """List FCY phases, ordered by race and start lap."""
    return yellows.select_fcy_phases(TimingData(spark, folder)["fcyphases"]).orderBy(
        "race_id", "start_lap"
    )


def laps_under_fcy(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each clean lap with the FCY phases that overlap it."""
    return TimingData(spark, folder).tagged_laps.select(
        *LAP_KEY, "driver_id", "lap_time_s", "under_fcy", "fcy_types"
    )


def fcy_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much real and virtual safety cars slow the field at each circuit."""
    data = TimingData(spark, folder)
    return pace.compute_fcy_slowdown(data.tagged_laps, data["races"])


def neutralised_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping and duplicate FCY phases into neutralised periods per race."""
    return yellows.merge_neutralised_periods(TimingData(spark, folder)["fcyphases"])
