"""Lap loading and cleaning queries: the full pipeline, plus individual steps that show their effect on each raw row."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.functions.numbers import parse_number
from lapwise.keys import LAP_KEY, STORED_LAP_KEY
from lapwise.operators import laps
from lapwise.sources import lap_csv


def laps_with_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Join race, driver and starting-grid details to each raw lap that has a known race and driver."""
    data = TimingData(spark, folder)
    return laps.laps_with_meta(
        data["laps"],
        data["races"],
        data["drivers"],
        laps.starter_grid(data["starterfields"]),
    )


def clean_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return analysis-ready laps: times parsed, invalid laps dropped, pit laps flagged and compounds filled."""
    return TimingData(spark, folder).clean_laps.select(*laps.CLEAN_COLUMNS)


def lap_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first twelve clean laps of each race."""
    return laps.lap_preview(TimingData(spark, folder).clean_laps)


def sorted_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return all clean laps sorted by race, driver code and lap."""
    return laps.sort_laps(clean_laps(spark, folder))


def driver_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean laps for the requested driver codes across all races."""
    data = TimingData(spark, folder)
    drivers = laps.filter_drivers_by_code(data["drivers"], data["race_requests"])
    return data.with_tables(drivers=drivers).clean_laps.select(*laps.CLEAN_COLUMNS)


def skip_opening_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean laps, excluding the first three laps of each race."""
    return laps.skip_opening_laps(clean_laps(spark, folder))


def compound_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each lap's absolute compounds to the names used in its season."""
    return laps.map_compound_names(TimingData(spark, folder).clean_laps)


def starter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each starter's grid position, result, team and status."""
    return laps.starter_grid(TimingData(spark, folder)["starterfields"])


def race_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw laps of all races with columns renamed to their internal names."""
    return laps.race_laps(TimingData(spark, folder)["laps"])


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw lap's join keys cast to integers."""
    return laps.normalize_keys(TimingData(spark, folder)["laps"]).select(
        *STORED_LAP_KEY, "driver_id"
    )


def laps_with_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Join starter details to each raw lap, keeping unmatched laps."""
    data = TimingData(spark, folder)
    return laps.laps_with_grid(
        data["laps"].select(*STORED_LAP_KEY, "driver_id"), data["starterfields"]
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw lap's numeric string columns. Unparseable values become null."""
    parsed = laps.coerce_numeric(race_laps(spark, folder))
    return parsed.select(
        *LAP_KEY, parse_number("laptime").alias("lap_time_s"), "race_time_s", "tireage"
    )


def valid_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw laps with a valid lap time, including those with an unknown race or driver."""
    return laps.valid_laps(race_laps(spark, folder)).select(
        *LAP_KEY, "driver_id", "lap_time_s"
    )


def pit_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each raw lap ends in a pit stop."""
    return laps.flag_pit_laps(race_laps(spark, folder)).select(
        *LAP_KEY, "pitstopduration", "is_pit"
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw lap's compounds with missing values filled."""
    return laps.fill_compounds(race_laps(spark, folder)).select(
        *LAP_KEY, "compound", "nextcompound"
    )


def select_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows exported when no starter list is available, omitting the grid columns."""
    return lap_csv.select_existing(
        TimingData(spark, folder).clean_laps, lap_csv.EXPORT_COLUMNS
    )
