"""Deduplicate live timing feed messages and derive race state from them.

Messages can arrive late, duplicated and out of order. Results depend only on the set of messages, so the same
functions work on a complete feed and on the micro-batches of :mod:`lapwise.streaming`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import is_positive, nan_to_null
from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import (
    DRIVE_KEY,
    FEED_LAP_KEY,
    STINT_KEY,
    drive_window,
    cumulative_window,
)
from lapwise.operators import stints
from lapwise.operators.laps import fill_compounds, flag_pit_laps
from lapwise.scaling import running

PACE_WINDOW = timedelta(minutes=5)
LATENESS_THRESHOLD = timedelta(minutes=10)
INACTIVITY_TIMEOUT = timedelta(minutes=5)

_LAP_FIELDS = (
    "laptime_ms",
    "compound",
    "pitstopduration",
    "nextcompound",
    "crossed_at",
    "withdrawn",
)


def has_lap_key() -> Column:
    """Return whether all of a message's lap key columns are non-null."""
    return (
        F.col("race_id").isNotNull()
        & F.col("driver_id").isNotNull()
        & F.col("lapno").isNotNull()
    )


def unkeyed_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages with an incomplete lap key."""
    return messages.filter(~has_lap_key()).distinct()


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the message with the highest id for each lap, including withdrawals.

    Each task keeps only its latest message per lap before the shuffle, so mass redeliveries do not cause skew.
    """
    latest_first = Window.partitionBy(*FEED_LAP_KEY).orderBy(F.desc("msg_id"))
    return (
        messages.filter(has_lap_key())
        .withColumn("age_rank", F.row_number().over(latest_first))
        .filter(F.col("age_rank") == 1)
        .withColumn("pitstopduration", nan_to_null("pitstopduration"))
        .select(*FEED_LAP_KEY, "msg_id", *_LAP_FIELDS)
    )


def standing_laps(latest: DataFrame) -> DataFrame:
    """Filter withdrawn laps out of :func:`latest_messages`."""
    return latest.filter(~F.col("withdrawn")).drop("withdrawn")


def current_laps(messages: DataFrame) -> DataFrame:
    """Return the laps remaining after all corrections and withdrawals. Invalid times are kept unchanged."""
    return standing_laps(latest_messages(messages))


def as_clean_laps(current: DataFrame) -> DataFrame:
    """Convert current laps with a valid time to the archive's clean lap schema. The feed has no positions."""
    timed_laps = current.filter(F.col("laptime_ms") > 0).withColumns(
        {
            "lap": F.col("lapno"),
            "position": F.lit(None).cast("long"),
            "lap_time_s": F.col("laptime_ms") / 1000,
        }
    )
    return fill_compounds(flag_pit_laps(timed_laps))


def drive_standings(current: DataFrame) -> DataFrame:
    """Return each driver's latest lap, current compound, best lap time and pit stop count."""
    return (
        current.filter(F.col("lapno") >= 1)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.max("lapno").alias("last_lap"),
            F.max_by("crossed_at", "lapno").alias("crossed_at"),
            F.max_by("compound", "lapno").alias("compound"),
            F.min(F.when(F.col("laptime_ms") > 0, F.col("laptime_ms"))).alias(
                "best_lap_ms"
            ),
            F.count_if(is_positive("pitstopduration")).alias("pit_stops"),
        )
    )


def leaderboard(standings: DataFrame) -> DataFrame:
    """Rank :func:`drive_standings` within each race by most laps, then by earliest crossing time."""
    order = [F.desc("last_lap"), F.asc_nulls_last("crossed_at"), "driver_id"]
    return running.add_row_number(standings, ["race_id"], order, "position").select(
        *DRIVE_KEY,
        "position",
        "last_lap",
        "crossed_at",
        "compound",
        "best_lap_ms",
        "pit_stops",
    )


def live_stint_models(current: DataFrame) -> DataFrame:
    """Fit a linear degradation model per stint. The feed has no tyre ages, so a reported tyre change ends a stint."""
    window = drive_window()
    is_tyre_change = F.col("is_pit") | (F.col("nextcompound") != "")
    is_new_stint = F.lag(is_tyre_change, 1, True).over(window) | (
        F.col("compound") != F.lag("compound").over(window)
    )
    stint_laps = stints.assign_stint_numbers(
        as_clean_laps(current).withColumn("new_stint", is_new_stint)
    )
    return stints.fit_stints(stints.index_pace_laps(stint_laps)).select(
        *STINT_KEY,
        "compound",
        "start_lap",
        "end_lap",
        "total_laps",
        "base_pace",
        "deg_rate",
    )


def pit_losses(current: DataFrame) -> DataFrame:
    """Compute each stop's time loss: in-lap plus out-lap, minus twice the preceding lap. Null until all arrive."""
    lap_window = Window.partitionBy(*DRIVE_KEY).orderBy("lapno")
    return (
        current.filter(F.col("laptime_ms") > 0)
        .select(
            *FEED_LAP_KEY,
            "pitstopduration",
            adjacent_lap_value("laptime_ms", lap_window, -1, "lapno").alias(
                "before_ms"
            ),
            F.col("laptime_ms").alias("in_lap_ms"),
            adjacent_lap_value("laptime_ms", lap_window, 1, "lapno").alias(
                "out_lap_ms"
            ),
        )
        .filter(is_positive("pitstopduration"))
        .withColumn(
            "loss_ms",
            (F.col("in_lap_ms") - F.col("before_ms"))
            + (F.col("out_lap_ms") - F.col("before_ms")),
        )
    )


def windowed_messages(messages: DataFrame, width: timedelta = PACE_WINDOW) -> DataFrame:
    """Deduplicate messages that have a race id and crossing time, and add their event-time window start."""
    window = F.window("crossed_at", f"{width.total_seconds():.0f} seconds")
    return (
        messages.dropna(subset=["race_id", "crossed_at"])
        .select(
            "msg_id", "race_id", "laptime_ms", "withdrawn", "crossed_at", "received_at"
        )
        .distinct()
        .withColumn("window_start", window.start)
    )


def pace_windows(
    windowed: DataFrame, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Aggregate :func:`windowed_messages` into pace and lateness metrics per race and window."""
    is_late = _exceeds_duration(F.col("crossed_at"), F.col("received_at"), late_after)
    valid_lap_ms = F.when(
        ~is_late & ~F.col("withdrawn") & (F.col("laptime_ms") > 0), F.col("laptime_ms")
    )
    return windowed.groupBy("race_id", "window_start").agg(
        F.count("*").alias("messages"),
        F.count_if(is_late).alias("late_messages"),
        F.count(valid_lap_ms).alias("pace_messages"),
        F.avg(valid_lap_ms).alias("mean_lap_ms"),
        F.min(valid_lap_ms).alias("best_lap_ms"),
    )


def line_crossings(messages: DataFrame) -> DataFrame:
    """Return each car's distinct crossing times. Withdrawn laps are included, since the car still crossed the line."""
    return messages.select(*DRIVE_KEY, "crossed_at").dropna().distinct()


def running_spells(
    crossings: DataFrame, silent_after: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Sessionize each car's :func:`line_crossings`, splitting on gaps longer than ``silent_after``."""
    crossing_window = Window.partitionBy(*DRIVE_KEY).orderBy("crossed_at")
    exceeds_timeout = _exceeds_duration(
        F.lag("crossed_at").over(crossing_window), F.col("crossed_at"), silent_after
    )
    return (
        crossings.withColumn("was_silent", exceeds_timeout)
        .withColumn(
            "spell", F.count_if("was_silent").over(cumulative_window(crossing_window))
        )
        .groupBy(*DRIVE_KEY, "spell")
        .agg(
            F.min("crossed_at").alias("first_crossed_at"),
            F.max("crossed_at").alias("last_crossed_at"),
            F.count("*").alias("crossings"),
        )
        .drop("spell")
    )


def _exceeds_duration(start: Column, end: Column, threshold: timedelta) -> Column:
    """Check if ``end - start`` exceeds ``threshold``. Uses epoch time, so the session time zone has no effect."""
    return F.unix_micros(end) - F.unix_micros(start) > threshold // timedelta(
        microseconds=1
    )
