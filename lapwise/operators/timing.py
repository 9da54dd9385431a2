"""Derive the archive's columns from raw timing: race times, positions, gaps, tyre ages and yellow-phase progress.

The input is the feed's current laps. Times are kept as integer milliseconds until the final step, so sums are exact.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.functions.numbers import to_milliseconds
from lapwise.functions.tyres import start_age
from lapwise.keys import (
    DRIVE_KEY,
    FEED_LAP_KEY,
    STORED_LAP_KEY,
    earlier,
    cumulative_window,
)
from lapwise.scaling import running
from lapwise.scaling.joins import fits_in_broadcast, join_summary
from lapwise.sources.workspace import materialize

# Phase types whose progress is stored in the archive, keyed by column suffix.
PHASE_TYPES = {"vsc": "VSC", "sc": "SC"}


def with_race_time(current_laps: DataFrame) -> DataFrame:
    """Add ``race_time_ms``, the cumulative lap time. It is null from the first missing or invalid lap onwards."""
    valid_ms = F.when(
        (F.col("lapno") >= 1) & (F.col("laptime_ms") > 0), F.col("laptime_ms")
    )
    window = cumulative_window(_lap_window())
    is_contiguous = F.count(valid_ms).over(window) == F.col("lapno")
    return current_laps.withColumn(
        "race_time_ms", F.when(is_contiguous, F.try_sum(valid_ms).over(window))
    )


def is_timed() -> Column:
    """Return whether a lap's race time is known."""
    return F.col("race_time_ms").isNotNull()


def get_timed_laps(current_laps: DataFrame) -> DataFrame:
    """Return the laps whose race time is known."""
    return with_race_time(current_laps).filter(is_timed())


def with_gaps(timed_laps: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Add each lap's ``position``, its ``gap_ms`` to the leader and its ``interval_ms`` to the car ahead.

    Passing the laps' source ``messages`` makes it cheaper to detect skewed groups.
    """
    race_time = F.col("race_time_ms")
    aggregates = {
        "cars_ahead": running.count(),
        "leader_ms": running.lowest(race_time),
        "next_car_ms": running.max_aggregate(race_time),
    }
    return (
        running.add_window_aggregates(
            timed_laps,
            ["race_id", "lapno"],
            ["race_time_ms", "driver_id"],
            before=aggregates,
            source=messages,
        )
        .withColumns(
            {
                "position": F.col("cars_ahead") + 1,
                "gap_ms": race_time - F.coalesce("leader_ms", race_time),
                "interval_ms": race_time - F.coalesce("next_car_ms", race_time),
            }
        )
        .drop(*aggregates)
    )


def race_gaps(timed_laps: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Return the race time, position, gap and interval of every timed lap."""
    return with_gaps(
        timed_laps.select(*FEED_LAP_KEY, "laptime_ms", "race_time_ms"), messages
    )


def compute_pit_rejoin_positions(
    timed_laps: DataFrame, pit_loss_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Compute where each car would rejoin if only it pitted on this lap, and the rivals directly ahead and behind.

    Each lap is exploded into two events: one at its actual race time and one at its rejoin time. The running count of
    actual events at the rejoin time gives the rejoin position, which is used to look up the two rivals.
    """
    group_cols = ["race_id", "lapno"]
    race_time = F.col("race_time_ms")
    is_rejoin = F.col("is_rejoin")
    events = (
        timed_laps.select(
            *FEED_LAP_KEY,
            race_time,
            F.explode(F.array(F.lit(False), F.lit(True))).alias("is_rejoin"),
        )
        .withColumn(
            "at_ms",
            race_time + F.when(is_rejoin, round(pit_loss_s * 1000)).otherwise(0),
        )
        .drop("race_time_ms")
    )
    aggregates = {"cars_before": running.total((~is_rejoin).cast("long"))}
    ranked_events = materialize(
        running.add_window_aggregates(
            events, group_cols, ["at_ms", "is_rejoin", "driver_id"], before=aggregates
        )
    )
    position = F.col("position")
    rejoin_position = F.col("rejoin_position")
    stops = ranked_events.groupBy(*FEED_LAP_KEY).agg(
        F.max(F.when(~is_rejoin, F.col("cars_before") + 1)).alias("position"),
        F.max(F.when(is_rejoin, F.col("cars_before"))).alias("rejoin_position"),
        F.max(F.when(is_rejoin, F.col("at_ms"))).alias("rejoin_ms"),
    )
    rival_positions = {
        "ahead": rejoin_position - (rejoin_position == position).cast("long"),
        "behind": rejoin_position + 1,
    }
    for side, rival_position in rival_positions.items():
        rivals = ranked_events.filter(~is_rejoin).select(
            *group_cols, F.col("cars_before") + 1, "driver_id", "at_ms"
        )
        rivals = rivals.toDF(*group_cols, "place", f"{side}_driver_id", f"{side}_ms")
        stops = stops.withColumn("place", rival_position).join(
            rivals, [*group_cols, "place"], "left"
        )
    return stops.select(
        *FEED_LAP_KEY,
        *("position", "rejoin_position"),
        *(
            "ahead_driver_id",
            (F.col("rejoin_ms") - F.col("ahead_ms")).alias("ahead_gap_ms"),
        ),
        *(
            "behind_driver_id",
            (F.col("behind_ms") - F.col("rejoin_ms")).alias("behind_gap_ms"),
        ),
    )


def count_driven_laps(current_laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Count laps driven per driver and per race as the highest lap number, or 0 for a starter with no laps."""
    drives = (
        current_laps.filter(F.col("lapno") >= 1)
        .groupBy(*DRIVE_KEY)
        .agg(F.max("lapno").alias("completedlaps"))
    )
    race_distances = drives.groupBy("race_id").agg(
        F.max("completedlaps").alias("nolaps")
    )
    participants = drives.join(
        starters.select(*DRIVE_KEY, F.lit(True).alias("is_starter")), DRIVE_KEY, "full"
    )
    return (
        join_summary(participants, race_distances, "race_id")
        .fillna({"completedlaps": 0, "is_starter": False})
        .withColumn("laps_down", F.col("nolaps") - F.col("completedlaps"))
        .select(*DRIVE_KEY, "completedlaps", "nolaps", "laps_down", "is_starter")
    )


def compute_starting_tyre_age(
    current_laps: DataFrame, starters: DataFrame
) -> DataFrame:
    """Compute each driver's tyre age at the start from the grid slot and the first lap's compound."""
    return (
        current_laps.filter(F.col("lapno") == 1)
        .join(starters, DRIVE_KEY, "left")
        .select(
            *DRIVE_KEY,
            "gridposition",
            "compound",
            start_age("gridposition", "compound").alias("start_age"),
        )
    )


def with_tyre_age(current_laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Add ``tireage``: laps since the last recorded tyre change, or else laps since the start plus the starting age."""
    last_change = F.max(F.when(F.col("nextcompound") != "", F.col("lapno"))).over(
        earlier(_lap_window())
    )
    first_compound = F.max(F.when(F.col("lapno") == 1, F.col("compound"))).over(
        cumulative_window(_lap_window())
    )
    initial_age = start_age("gridposition", first_compound)
    return (
        current_laps.join(
            starters.select(*DRIVE_KEY, "gridposition"), DRIVE_KEY, "left"
        )
        .withColumn("tireage", F.col("lapno") - F.coalesce(last_change, -initial_age))
        .drop("gridposition")
    )


def fcy_lap_progress(timed_laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Return one row per overlapping lap and phase, with the overlap's start and end as fractions of the lap time.

    If the phases are too large to broadcast, they are joined to drives first, so the laps are never shuffled by race.
    """
    phase_start = F.col("start_ms")
    phase_end = F.col("end_ms")
    lap_end = F.col("race_time_ms")
    lap_start = lap_end - F.col("laptime_ms")
    overlap_start = F.greatest(phase_start, lap_start)
    overlap_end = F.least(phase_end, lap_end)
    intervals = _select_phase_times(phases).filter(phase_end > phase_start)
    join_key = ["race_id"]
    if not fits_in_broadcast(intervals):
        intervals = (
            timed_laps.filter(F.col("lapno") == 1)
            .select(*DRIVE_KEY)
            .join(intervals, "race_id")
        )
        join_key = DRIVE_KEY
    return (
        timed_laps.join(intervals, join_key)
        .filter(overlap_start < overlap_end)
        .select(
            *FEED_LAP_KEY,
            "phase_id",
            "type",
            ((overlap_start - lap_start) / F.col("laptime_ms")).alias("start_share"),
            ((overlap_end - lap_start) / F.col("laptime_ms")).alias("end_share"),
        )
    )


def compute_fcy_race_progress(timed_laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Compute the leader's lap number and race progress at the start and end of each phase.

    Times outside the race produce nulls. The window runs over only one row per race and lap number.
    """
    leader_laps = (
        timed_laps.groupBy("race_id", "lapno")
        .agg(F.min("race_time_ms").alias("to_ms"))
        .withColumn(
            "from_ms",
            F.lag("to_ms", 1, 0).over(Window.partitionBy("race_id").orderBy("lapno")),
        )
    )
    lap = F.col("lapno")
    from_ms = F.col("from_ms")
    to_ms = F.col("to_ms")

    def get_progress(race_time: Column) -> tuple[Column, Column]:
        on_lap = (from_ms <= race_time) & (race_time < to_ms)
        return F.max(F.when(on_lap, lap)), F.max(
            F.when(on_lap, lap - 1 + (race_time - from_ms) / (to_ms - from_ms))
        )

    (start_lap, start_progress), (end_lap, end_progress) = get_progress(
        F.col("start_ms")
    ), get_progress(F.col("end_ms"))
    return (
        _select_phase_times(phases)
        .join(leader_laps, "race_id")
        .groupBy("phase_id", "race_id", "type")
        .agg(
            start_lap.alias("startlap"),
            end_lap.alias("endlap"),
            start_progress.alias("startraceprog"),
            end_progress.alias("endraceprog"),
        )
    )


def archive_laps(laps: DataFrame, starters: DataFrame, phases: DataFrame) -> DataFrame:
    """Convert the timed laps from :func:`with_race_time` to the archive schema, with times in seconds."""
    progress_aggs = {}
    for suffix, phase_type in PHASE_TYPES.items():
        matches_type = F.col("type") == phase_type
        progress_aggs[f"startlapprog_{suffix}"] = F.min(
            F.when(matches_type, F.col("start_share"))
        )
        progress_aggs[f"endlapprog_{suffix}"] = F.max(
            F.when(matches_type, F.col("end_share"))
        )
    fcy_progress = (
        fcy_lap_progress(laps.filter(is_timed()), phases)
        .groupBy(*FEED_LAP_KEY)
        .agg(*(expr.alias(name) for name, expr in progress_aggs.items()))
    )
    time_cols = {
        "laptime": "laptime_ms",
        "racetime": "race_time_ms",
        "gap": "gap_ms",
        "interval": "interval_ms",
    }
    return (
        with_gaps(
            with_tyre_age(laps, starters)
            .filter(is_timed())
            .drop("msg_id", "crossed_at"),
            laps,
        )
        .join(fcy_progress, FEED_LAP_KEY, "left")
        .select(
            *STORED_LAP_KEY,
            "driver_id",
            *((F.col(ms_col) / 1000).alias(name) for name, ms_col in time_cols.items()),
            *("compound", "tireage", "pitstopduration", "nextcompound"),
            *progress_aggs,
        )
    )


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*DRIVE_KEY).orderBy("lapno")


def _select_phase_times(phases: DataFrame) -> DataFrame:
    return phases.select(
        F.col("id").alias("phase_id"),
        "race_id",
        "type",
        to_milliseconds("startracetime").alias("start_ms"),
        to_milliseconds("endracetime").alias("end_ms"),
    )
