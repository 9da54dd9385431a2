"""Derive a race's classification from raw timing: who finished, who retired, and in which order."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import DRIVE_KEY, FEED_LAP_KEY
from lapwise.operators.races import select_race_details
from lapwise.operators.results import DISQUALIFIED, FINISHED, RETIRED
from lapwise.scaling import running
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# When crossing times are missing, a car that completed this fraction of the winner's laps counts as a finisher.
MIN_CLASSIFIED_FRACTION = 0.9
# Before the flag, a car counts as retired after this many laps of inactivity, at both the leader's pace and its own.
INACTIVITY_LAPS = 2

REINSTATED, DISTANCE = "REINSTATED", "DISTANCE"


def official_results(
    laps: DataFrame, starters: DataFrame, races: DataFrame, rulings: DataFrame
) -> DataFrame:
    """Compute official results for races with current feed laps, covering every starter and driver with such a lap.

    The flag falls at the first crossing that completes the distance from :func:`get_race_distances`. A car finishes
    (``status`` F) on its first lap that reaches the distance or ends at or after the flag; later laps are ignored.
    Other cars are DNF, and a car whose latest ruling disqualifies it is DQ. If the distance is unknown or no car has
    reached it, the highest lap so far is used instead and the result is ``provisional``.

    Results are ordered by ``completedlaps`` descending, then by crossing time, with disqualified cars last.
    """
    lap = F.col("lapno")
    crossed_at = F.col("crossed_at")
    planned = F.col("planned")
    laps = materialize(laps.filter(lap >= 1).select(*FEED_LAP_KEY, "crossed_at"))
    leader_crossings = laps.groupBy("race_id", "lapno").agg(
        F.min("crossed_at").alias("crossed_at")
    )
    flag_times = materialize(
        leader_crossings.join(get_race_distances(races, rulings), "race_id", "left")
        .withColumn(
            "distance", F.least(planned, F.max(lap).over(Window.partitionBy("race_id")))
        )
        .groupBy(
            "race_id",
            "distance",
            (~planned.eqNullSafe(F.col("distance"))).alias("provisional"),
        )
        .agg(F.min(F.when(lap >= F.col("distance"), crossed_at)).alias("flag_at"))
    )
    crossing = F.struct(lap, crossed_at)
    is_finished = (lap >= F.col("distance")) | (crossed_at >= F.col("flag_at"))
    drives = (
        join_summary(laps, flag_times, "race_id")
        .groupBy(*DRIVE_KEY)
        .agg(
            F.min(F.when(is_finished, crossing)).alias("finish"),
            F.max(crossing).alias("last"),
        )
        .join(starters.select(*DRIVE_KEY), DRIVE_KEY, "full")
        .join(resolve_disqualifications(rulings), DRIVE_KEY, "left")
    )
    final_crossing = F.coalesce("finish", "last")
    status = (
        F.when(F.col("ruled_out"), DISQUALIFIED)
        .when(F.isnotnull("finish"), FINISHED)
        .otherwise(RETIRED)
    )
    results = join_summary(drives, flag_times, "race_id").select(
        *(*DRIVE_KEY, "provisional", status.alias("status")),
        F.coalesce(final_crossing.lapno, F.lit(0)).alias("completedlaps"),
        final_crossing.crossed_at.alias("crossed_at"),
    )
    return _assign_result_positions(results).select(
        *DRIVE_KEY, "status", "resultposition", "completedlaps", "provisional"
    )


def classify(
    latest_messages: DataFrame,
    starters: DataFrame,
    races: DataFrame,
    rulings: DataFrame,
) -> DataFrame:
    """Classify every driver who started or was timed in a feed race, using the latest message for each lap.

    Unlike :func:`official_results`, this infers each car's most likely status, even mid-race or with timing gaps.

    The flag falls when the first car completes the distance from :func:`get_race_distances`. Each car's race ends at
    its next crossing; later laps are ignored. Before the flag, or if the distance is unknown, the result is
    ``provisional``: what it would be if the race were stopped now. ``basis`` records which rule set the ``status``:

    ==================  ======  ================================================================
    ``stewards``        DQ      per the latest ruling, falling back to the starter list
    ``laps_struck_out`` DQ      the car was timed, but all of its laps have been withdrawn
    ``running``         F       the flag has not fallen and the car is still active
    ``no_laps``         DNF     the car never completed a lap
    ``took_flag``       F       it is on the winner's lap, or crossed the line after the flag fell
    ``stopped_early``   DNF     its last crossing was before the flag, or it is inactive
    ``distance``        F, DNF  a crossing time is missing, so the completed lap fraction is used
    ==================  ======  ================================================================

    Results are ordered by completed laps descending, then by crossing time, with disqualified cars last. As in the
    archive's official results, a retired car therefore ranks ahead of a slower finisher on the same lap.
    """
    laps = materialize(
        latest_messages.filter(F.col("lapno") >= 1).select(
            *FEED_LAP_KEY, "crossed_at", "withdrawn"
        )
    )
    flag_times = materialize(
        _get_chequered_flag_times(laps, get_race_distances(races, rulings))
    )
    drives = (
        _get_last_crossings(join_summary(laps, flag_times, "race_id"))
        .join(
            starters.select(*DRIVE_KEY, "status", F.lit(True).alias("is_starter")),
            DRIVE_KEY,
            "full",
        )
        .join(resolve_disqualifications(rulings), DRIVE_KEY, "left")
    )
    entries = join_summary(drives, flag_times, "race_id").fillna(
        {"completedlaps": 0, "is_starter": False}
    )
    completed_laps = F.col("completedlaps")
    distance = F.col("nolaps")
    basis = F.col("basis")
    status = (
        F.when(basis.isin("stewards", "laps_struck_out"), DISQUALIFIED)
        .when(basis.isin("running", "took_flag"), FINISHED)
        .when(
            (basis == "distance")
            & (completed_laps >= F.floor(distance * MIN_CLASSIFIED_FRACTION)),
            FINISHED,
        )
        .otherwise(RETIRED)
    )
    return _assign_result_positions(
        entries.withColumn("basis", _status_reason()).withColumn("status", status)
    ).select(
        *DRIVE_KEY,
        *("status", "resultposition", "completedlaps"),
        (distance - completed_laps).alias("laps_down"),
        *("basis", "is_starter", "provisional"),
    )


def get_race_distances(races: DataFrame, rulings: DataFrame) -> DataFrame:
    """Return each race's ``planned`` laps from the latest valid stewards' ruling, falling back to the calendar."""
    overrides = (
        rulings.filter(
            (_normalized_ruling() == DISTANCE)
            & (F.col("laps") > 0)
            & F.col("race_id").isNotNull()
        )
        .groupBy("race_id")
        .agg(F.max_by("laps", "ruling_id").alias("ruled"))
    )
    scheduled = select_race_details(
        races.filter(F.col("nolapsplanned") > 0), "nolapsplanned"
    )
    planned = F.coalesce("ruled", "nolapsplanned").alias("planned")
    return scheduled.join(overrides, "race_id", "full").select("race_id", planned)


def resolve_disqualifications(rulings: DataFrame) -> DataFrame:
    """Derive ``ruled_out`` from the latest disqualification or reinstatement of each drive that has one."""
    decisions = rulings.filter(_normalized_ruling().isin(DISQUALIFIED, REINSTATED))
    return decisions.groupBy(*DRIVE_KEY).agg(
        F.max_by(_normalized_ruling() == DISQUALIFIED, "ruling_id").alias("ruled_out")
    )


def _normalized_ruling() -> Column:
    return F.translate("ruling", string.ascii_lowercase, string.ascii_uppercase)


def _assign_result_positions(results: DataFrame) -> DataFrame:
    order = [
        F.col("status") == DISQUALIFIED,
        F.desc("completedlaps"),
        F.asc_nulls_last("crossed_at"),
        "driver_id",
    ]
    return running.add_row_number(
        materialize(results), ["race_id"], order, "resultposition"
    )


def _get_chequered_flag_times(laps: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each race's ``nolaps`` so far, flag time, and the leader's crossing time ``INACTIVITY_LAPS`` laps ago.

    Each window partition holds only one row per lap of a race.
    """
    lap = F.col("lapno")
    nolaps = F.col("nolaps")
    planned = F.col("planned")
    is_valid = ~F.col("withdrawn")
    crossing_time = F.when(is_valid, F.col("crossed_at"))
    lap_summary = laps.groupBy("race_id", "lapno").agg(
        F.bool_or(is_valid).alias("driven"),
        F.min(crossing_time).alias("first_at"),
        F.max(crossing_time).alias("last_at"),
    )
    counted_lap = F.when(
        F.col("driven") & (planned.isNull() | (lap <= planned)), lap
    ).otherwise(0)
    return (
        lap_summary.join(distances, "race_id", "left")
        .withColumn("nolaps", F.max(counted_lap).over(Window.partitionBy("race_id")))
        .groupBy(
            "race_id", "nolaps", (~nolaps.eqNullSafe(planned)).alias("provisional")
        )
        .agg(
            F.max(F.when(lap == planned, F.col("first_at"))).alias("flag_at"),
            F.max(F.when(lap <= nolaps - INACTIVITY_LAPS, F.col("first_at"))).alias(
                "overdue_before"
            ),
            F.max("last_at").alias("now"),
        )
    )


def _get_last_crossings(laps: DataFrame) -> DataFrame:
    """Return each drive's last counted lap and its mean lap duration."""
    lap = F.when(
        ~F.col("withdrawn") & (F.col("lapno") <= F.col("nolaps")), F.col("lapno")
    )
    lap_after_flag = F.when(F.col("crossed_at") >= F.col("flag_at"), lap)
    timed_lap = F.when(F.isnotnull("crossed_at"), lap)
    epoch_s = F.when(lap.isNotNull(), _to_epoch_seconds("crossed_at"))
    return laps.groupBy(*DRIVE_KEY).agg(
        F.coalesce(F.min(lap_after_flag), F.max(lap), F.lit(0)).alias("completedlaps"),
        F.coalesce(
            F.min_by("crossed_at", lap_after_flag), F.max_by("crossed_at", lap)
        ).alias("crossed_at"),
        F.try_divide(
            F.max(epoch_s) - F.min(epoch_s), F.max(timed_lap) - F.min(timed_lap)
        ).alias("usual_lap_s"),
        F.bool_and("withdrawn").alias("struck_out"),
    )


def _status_reason() -> Column:
    completed_laps = F.col("completedlaps")
    crossed_at = F.col("crossed_at")
    is_provisional = F.col("provisional")
    is_active = (
        (F.col("nolaps") <= INACTIVITY_LAPS)
        | (crossed_at >= F.coalesce("overdue_before", crossed_at))
        | (
            _to_epoch_seconds("now") - _to_epoch_seconds("crossed_at")
            <= INACTIVITY_LAPS * F.col("usual_lap_s")
        )
    )
    return (
        F.when(F.coalesce("ruled_out", F.col("status") == DISQUALIFIED), "stewards")
        .when(F.col("struck_out"), "laps_struck_out")
        .when(is_provisional & is_active, "running")
        .when(completed_laps == 0, "no_laps")
        .when(
            ~is_provisional
            & ((completed_laps == F.col("nolaps")) | (crossed_at >= F.col("flag_at"))),
            "took_flag",
        )
        .when(
            crossed_at
            < F.when(is_provisional, F.col("overdue_before")).otherwise(
                F.col("flag_at")
            ),
            "stopped_early",
        )
        .otherwise("distance")
    )


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("double")
