"""Transform stored laps into the clean laps that every analysis starts from."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import (
    is_positive,
    nan_to_null,
    parse_decimal,
    parse_number,
)
from lapwise.functions.tyres import UNKNOWN_COMPOUND, compound_name
from lapwise.keys import DRIVE_KEY, LAP_KEY, LAP_ORDER
from lapwise.operators.races import select_race_details
from lapwise.scaling.joins import join_lookups, join_per_drive

OPENING_LAPS = 3
PREVIEW_ROWS = 12

CLEAN_COLUMNS = (
    *DRIVE_KEY,
    "driver_code",
    *LAP_ORDER,
    "lap_time_s",
    "race_time_s",
    "compound",
    "tireage",
    "is_pit",
    "pitstopduration",
    "nextcompound",
)
_RACE_COLUMNS = ("season", "date", "location", "nolaps", "tracklength")
_SORT_COLUMNS = ("driver_code", "driver_id", *LAP_ORDER)


def normalize_keys(df: DataFrame) -> DataFrame:
    """Cast the race and driver ids to BIGINT, regardless of source type. Invalid ids become null."""
    return df.withColumns({key: F.col(key).try_cast("long") for key in DRIVE_KEY})


def select_driver_details(drivers: DataFrame) -> DataFrame:
    """Select each driver's code and name, keyed by ``driver_id``. Codes need not be unique."""
    return drivers.select(
        F.col("id").alias("driver_id"),
        F.col("initials").alias("driver_code"),
        F.col("name").alias("driver_name"),
    )


def filter_drivers_by_code(drivers: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep the drivers whose code appears as a ``driver_code`` in ``codes``."""
    return drivers.join(
        codes.select(F.col("driver_code").alias("initials")).distinct(),
        "initials",
        "left_semi",
    )


def starter_grid(starters: DataFrame) -> DataFrame:
    """Select each starter's grid position, result position, team and status."""
    return starters.select(
        *DRIVE_KEY, "gridposition", "resultposition", "team", "status"
    )


def race_laps(laps: DataFrame, race_ids: Iterable[int] | None = None) -> DataFrame:
    """Return stored laps, optionally filtered to ``race_ids``, with ``lapno`` renamed to ``lap``."""
    selected_laps = (
        laps if race_ids is None else laps.filter(F.col("race_id").isin(list(race_ids)))
    )
    return selected_laps.withColumnRenamed("lapno", "lap")


def laps_with_meta(
    laps: DataFrame, races: DataFrame, drivers: DataFrame, *optional_lookups: DataFrame
) -> DataFrame:
    """Join race and driver details to stored laps. Laps of unknown races or drivers are dropped.

    ``optional_lookups`` are additional tables with one row per race or per drive, such as :func:`starter_grid`.
    They are left-joined, so unmatched laps are kept with nulls.
    """
    joined = join_per_drive(
        race_laps(laps),
        required=_get_dimension_tables(races, drivers),
        optional=optional_lookups,
    )
    leading_columns = [
        "race_id",
        *_RACE_COLUMNS,
        "driver_id",
        "driver_code",
        "driver_name",
    ]
    return joined.select(
        *leading_columns,
        *(name for name in joined.columns if name not in leading_columns),
    )


def drives_with_meta(
    drives: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Like :func:`laps_with_meta`, but for per-drive aggregates. Aggregating first avoids shuffling the laps."""
    return join_lookups(drives, required=_get_dimension_tables(races, drivers))


def laps_with_grid(laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Left-join :func:`starter_grid` to laps from any source. Unmatched laps are kept with nulls."""
    return normalize_keys(laps).join(
        normalize_keys(starter_grid(starters)), DRIVE_KEY, "left"
    )


def has_valid_time() -> Column:
    """Return whether a stored lap's time is a finite, positive decimal number."""
    # The logarithm is null at or below zero, so both bounds are checked while parsing the string only once.
    return F.log(parse_decimal("laptime")) < math.inf


def valid_laps(laps: DataFrame) -> DataFrame:
    """Keep laps with a valid time and add it as ``lap_time_s``. Grid rows have no time and are dropped."""
    return laps.filter(has_valid_time()).withColumn(
        "lap_time_s", F.col("laptime").try_cast("double")
    )


def coerce_numeric(laps: DataFrame) -> DataFrame:
    """Add ``race_time_s`` and parse ``tireage`` as a number. Invalid values in either become null."""
    return laps.withColumns(
        {"race_time_s": parse_number("racetime"), "tireage": parse_number("tireage")}
    )


def flag_pit_laps(laps: DataFrame) -> DataFrame:
    """Add ``is_pit``, true when the lap ends in a pit stop with a positive recorded duration."""
    return laps.withColumns(
        {
            "is_pit": is_positive("pitstopduration"),
            "pitstopduration": nan_to_null("pitstopduration"),
        }
    )


def fill_compounds(laps: DataFrame) -> DataFrame:
    """Fill null ``compound`` with 'UNK' and null ``nextcompound`` with ''. Other values are unchanged."""
    return laps.fillna({"compound": UNKNOWN_COMPOUND, "nextcompound": ""})


def clean(laps: DataFrame) -> DataFrame:
    """Drop invalid laps, parse numeric columns, flag pit laps and fill compounds. Duplicate lap numbers are kept."""
    return (
        laps.transform(valid_laps)
        .transform(coerce_numeric)
        .transform(flag_pit_laps)
        .transform(fill_compounds)
    )


def filter_laps_by_driver(laps: DataFrame, code: str) -> DataFrame:
    """Keep the rows whose ``driver_code`` exactly matches ``code``."""
    return laps.filter(F.col("driver_code") == code)


def skip_opening_laps(laps: DataFrame, opening_laps: int = OPENING_LAPS) -> DataFrame:
    """Drop the opening laps of the race, which are distorted by the start and cold tyres."""
    return laps.filter(F.col("lap") > opening_laps)


def sort_laps(laps: DataFrame) -> DataFrame:
    """Sort laps in display order: by race, driver code and lap."""
    return laps.orderBy("race_id", *_SORT_COLUMNS)


def lap_preview(laps: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each race's first ``num_rows`` clean laps in display order. The limit is pushed below the shuffle."""
    preview_window = Window.partitionBy("race_id").orderBy(*_SORT_COLUMNS)
    return (
        laps.withColumn("row_no", F.row_number().over(preview_window))
        .filter(F.col("row_no") <= num_rows)
        .withColumn("row_no", F.col("row_no").cast("long"))
        .select(
            "race_id",
            "row_no",
            "driver_id",
            "driver_code",
            "lap",
            "lap_time_s",
            "compound",
            "tireage",
            "is_pit",
        )
    )


def map_compound_names(laps: DataFrame) -> DataFrame:
    """Map each clean lap's current and next compound to the names used in its season."""
    return laps.select(
        *LAP_KEY,
        "season",
        "compound",
        compound_name("season", "compound").alias("compound_name"),
        compound_name("season", "nextcompound").alias("next_compound_name"),
    )


def _get_dimension_tables(races: DataFrame, drivers: DataFrame) -> list[DataFrame]:
    return [select_race_details(races, *_RACE_COLUMNS), select_driver_details(drivers)]
