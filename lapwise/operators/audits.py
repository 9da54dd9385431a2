"""Data quality checks for the stored timing tables. Each check returns its findings instead of raising."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.numbers import parse_number
from lapwise.functions.tyres import parse_available_compounds
from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import DRIVE_KEY, LAP_KEY, drive_window
from lapwise.operators.laps import has_valid_time
from lapwise.operators.races import with_race
from lapwise.operators.results import filter_completed_starts, is_retirement
from lapwise.scaling.joins import (
    fits_in_broadcast,
    join_lookups,
    join_null_safe,
    join_per_drive,
    join_summary,
)
from lapwise.sources.constants import create_literal_df
from lapwise.sources.schemas import FOREIGN_KEYS, PARENT_TABLES
from lapwise.sources.workspace import materialize

# Maximum combined rounding error of three times stored at millisecond precision.
MAX_DRIFT_S = 0.0015


def rejected_laps(laps: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the stored laps that cleaning rejects, with all columns and the first applicable ``reason``.

    If races or drivers are too large to broadcast, drives with an unknown race or driver are found first using only
    the key columns. That result is usually small enough to broadcast, which avoids shuffling the laps.
    """
    lookups = [
        races.select(F.col("id").alias("race_id"), F.lit(True).alias("known_race")),
        drivers.select(
            F.col("id").alias("driver_id"), F.lit(True).alias("known_driver")
        ),
    ]
    key_error = F.when(F.isnull("known_race"), "unknown_race").when(
        F.isnull("known_driver"), "unknown_driver"
    )
    time_error = (
        F.when(has_valid_time(), None)
        .when(
            F.col("laptime").isNull() | ~F.col("laptime").rlike(r"\S"), "missing_time"
        )
        .when(parse_number("laptime").isNull(), "not_a_number")
        .otherwise("not_positive")
    )
    if all(map(fits_in_broadcast, lookups)):
        checked = join_per_drive(laps, optional=lookups).withColumn(
            "bad_key", key_error
        )
    else:
        drives = join_lookups(
            laps.select(*DRIVE_KEY).distinct(), optional=lookups
        ).select(*DRIVE_KEY, key_error.alias("bad_key"))
        checked = join_null_safe(
            laps,
            materialize(drives.dropna(subset="bad_key").hint("rebalance")),
            DRIVE_KEY,
            "left",
        )
    return checked.select(
        *laps.columns, F.coalesce("bad_key", time_error).alias("reason")
    ).dropna(subset="reason")


def foreign_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned values per foreign key. Each table is scanned once, reading only its key columns."""
    key_counts = [
        _count_key_usage(tables[name], name, columns)
        for name, columns in FOREIGN_KEYS.items()
    ]
    parent_keys = [
        tables[name].select(
            F.lit(column).alias("column_name"),
            F.col("id").alias("key"),
            F.lit(True).alias("known"),
        )
        for column, name in PARENT_TABLES.items()
    ]
    row_count = F.col("rows")
    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()
    findings = (
        reduce(DataFrame.unionByName, key_counts)
        .join(
            reduce(DataFrame.unionByName, parent_keys), ["column_name", "key"], "left"
        )
        .select("table_name", "column_name", "key", "known", "rows")
    )
    # Ensure every foreign key appears in the output, even if its table is empty.
    zero_counts = create_literal_df(
        findings.sparkSession,
        [
            (name, column, 0)
            for name, columns in FOREIGN_KEYS.items()
            for column in columns
        ],
        "table_name string, column_name string, rows long",
    )
    return (
        findings.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), row_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _count_key_usage(
    table: DataFrame, name: str, columns: tuple[str, ...]
) -> DataFrame:
    return (
        table.unpivot([], list(columns), "column_name", "key")
        .groupBy("column_name", "key")
        .agg(F.count("*").alias("rows"))
        .withColumn("table_name", F.lit(name))
    )


def audit_lap_sequences(laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Return drives with missing or duplicate laps, or whose laps do not match the starter list."""
    valid_laps = laps.filter((F.col("lapno") >= 1) & F.col("driver_id").isNotNull())
    # Encode lap numbers in 64-bit bitmaps so that only one or two rows per drive are shuffled.
    lap_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("lapno") % 64).cast("int")
    )
    drives = (
        valid_laps.groupBy(*DRIVE_KEY, F.shiftright("lapno", 6))
        .agg(
            F.max("lapno").alias("last_lap"),
            F.count("*").alias("rows"),
            F.bit_or(lap_bit).alias("seen"),
        )
        .groupBy(*DRIVE_KEY)
        .agg(
            F.max("last_lap").alias("last_lap"),
            (F.max("last_lap") - F.sum(F.bit_count("seen"))).alias("missing_laps"),
            (F.sum("rows") - F.sum(F.bit_count("seen"))).alias("repeated_laps"),
        )
    )
    expected_drives = join_summary(
        starters, valid_laps.select("race_id").distinct(), "race_id", "left_semi"
    ).select(*DRIVE_KEY, F.lit(True).alias("is_starter"), "completedlaps")
    is_invalid = (
        (F.col("missing_laps") > 0)
        | (F.col("repeated_laps") > 0)
        | ~F.col("is_starter")
        | (F.col("completedlaps") != F.col("last_lap"))
    )
    return (
        drives.join(expected_drives, DRIVE_KEY, "full")
        .fillna(
            {"last_lap": 0, "missing_laps": 0, "repeated_laps": 0, "is_starter": False}
        )
        .filter(is_invalid)
    )


def with_clock_drift(laps: DataFrame) -> DataFrame:
    """Add each clean lap's expected race time, based on the previous lap, and the stored time's drift from it."""
    started_at = F.when(F.col("lap") == 1, 0.0).otherwise(
        adjacent_lap_value("race_time_s", drive_window(), -1)
    )
    return laps.withColumn("expected_s", started_at + F.col("lap_time_s")).withColumn(
        "drift_s", F.col("race_time_s") - F.col("expected_s")
    )


def audit_race_times(laps: DataFrame, max_drift_s: float = MAX_DRIFT_S) -> DataFrame:
    """Return clean laps whose stored race time differs from the expected time by more than ``max_drift_s``."""
    return (
        with_clock_drift(laps)
        .filter(F.abs("drift_s") > max_drift_s)
        .select(*LAP_KEY, "driver_id", "race_time_s", "expected_s", "drift_s")
    )


def audit_compounds(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Return recorded compounds that have no exact match among the race's available compounds."""
    usage = (
        laps.filter(F.col("compound").isNotNull())
        .groupBy(*DRIVE_KEY, "compound")
        .agg(F.count("*").alias("laps"), F.min("lapno").alias("first_lap"))
        .groupBy("race_id", "compound")
        .agg(
            F.sum("laps").alias("laps"),
            F.count("driver_id").alias("drivers"),
            F.min("first_lap").alias("first_lap"),
        )
    )
    return (
        with_race(usage, races, "availablecompounds")
        .filter(~F.array_contains(parse_available_compounds(), F.col("compound")))
        .drop("availablecompounds")
    )


def reconcile_retirements(
    retirements: DataFrame, starters: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute accident and failure rates per driver and season, and reconcile reported counts with race results."""
    results = (
        with_race(
            filter_completed_starts(starters),
            races.filter(F.col("season").isNotNull()),
            "season",
        )
        .groupBy("season", "driver_id")
        .agg(F.count("*").alias("starts"), F.count_if(is_retirement()).alias("dnfs"))
    )
    match_status = (
        F.when(F.col("accidents").isNull() | F.col("failures").isNull(), "unreported")
        .when(F.try_add("accidents", "failures") == F.col("dnfs"), "agrees")
        .otherwise("differs")
    )
    return (
        results.join(retirements, ["season", "driver_id"], "full")
        .fillna(0, ["starts", "dnfs"])
        .withColumns(
            {
                "accident_rate": F.try_divide("accidents", "starts"),
                "failure_rate": F.try_divide("failures", "starts"),
                "verdict": match_status,
            }
        )
    )
