"""Position-based race analysis: overtakes, lead spells, battles and undercuts.

These operators read stored laps, since a position is available even when the lap time is missing.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions.numbers import is_positive
from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import DRIVE_KEY, STORED_LAP_KEY, cumulative_window
from lapwise.scaling.inversions import count_inversions
from lapwise.scaling.sizing import spread
from lapwise.sources.workspace import materialize

BATTLE_INTERVAL_S = 1.0
MIN_BATTLE_LAPS = 3
UNDERCUT_WINDOW_LAPS = 5


def get_lap_positions(laps: DataFrame) -> DataFrame:
    """Deduplicate to one row per driver and race lap, keeping the best position, and add ``is_pit``."""
    race_laps = spread(
        laps.filter((F.col("lapno") >= 1) & F.col("driver_id").isNotNull()), *DRIVE_KEY
    )
    return (
        race_laps.withColumn(
            "repeated", F.lag("lapno").over(_lap_window()).eqNullSafe(F.col("lapno"))
        )
        .filter(~F.col("repeated"))
        .select(
            *DRIVE_KEY,
            "lapno",
            "position",
            "interval",
            is_positive("pitstopduration").alias("is_pit"),
        )
    )


def overtake_counts(positions: DataFrame) -> DataFrame:
    """Count the on-track overtakes each driver made and conceded, from :func:`get_lap_positions`.

    A lap counts as raced if neither it nor the previous lap ends in the pits, and an overtake requires both
    cars to have raced the lap. Positions gained through pit stops and retirements are therefore excluded.
    """
    on_track_position = F.when(~F.col("is_pit"), F.col("position"))
    start_position = F.when(
        ~F.col("is_pit"),
        adjacent_lap_value(on_track_position, _lap_window(), -1, "lapno"),
    )
    transitions = materialize(
        positions.select(
            *DRIVE_KEY, "lapno", "position", start_position.alias("started_from")
        )
    )
    passes = count_inversions(
        transitions.dropna(subset="started_from"),
        ["race_id", "lapno"],
        "started_from",
        "position",
    )
    return (
        transitions.select(
            *DRIVE_KEY,
            "started_from",
            F.lit(0).alias("passed"),
            F.lit(0).alias("passed_by"),
        )
        .unionByName(
            passes.select(*DRIVE_KEY, "passed", "passed_by"), allowMissingColumns=True
        )
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("started_from").alias("raced_laps"),
            F.sum("passed").alias("passes_made"),
            F.sum("passed_by").alias("passes_suffered"),
        )
    )


def find_lead_spells(laps: DataFrame) -> DataFrame:
    """Find runs of laps led by the same driver. A missing lap ends a run. Assumes one leader row per race lap."""
    leaders = laps.filter(
        (F.col("position") == 1)
        & (F.col("lapno") >= 1)
        & F.col("driver_id").isNotNull()
    )
    return (
        _assign_run_ids(
            leaders,
            Window.partitionBy("race_id").orderBy("lapno"),
            "driver_id",
            "spell_no",
        )
        .groupBy("race_id", "spell_no", "driver_id")
        .agg(
            *_lap_range_aggregates(),
            F.max_by(is_positive("pitstopduration"), "lapno").alias("ended_in_pits"),
        )
    )


def close_battles(
    positions: DataFrame,
    max_interval_s: float = BATTLE_INTERVAL_S,
    min_laps: int = MIN_BATTLE_LAPS,
) -> DataFrame:
    """Find runs of laps on which a driver closely followed the same car, from :func:`get_lap_positions`."""
    # Explode each lap to its own position and the one behind, which needs one scan where a self-join needs two.
    is_chaser = F.col("is_chaser")
    roles = F.array_compact(
        F.array(
            F.lit(False), F.when(F.col("interval").between(0, max_interval_s), True)
        )
    )
    close_pairs = (
        positions.withColumn("is_chaser", F.explode(roles))
        .withColumn(
            "position",
            F.when(is_chaser, F.col("position")).otherwise(_position_behind()),
        )
        .transform(spread, *STORED_LAP_KEY)
        .groupBy(*STORED_LAP_KEY)
        .agg(
            *(
                F.max(F.when(is_chaser, F.col(name))).alias(name)
                for name in ("driver_id", "interval")
            ),
            F.max(F.when(~is_chaser, F.col("driver_id"))).alias("ahead_driver_id"),
        )
        .filter(F.col("driver_id") != F.col("ahead_driver_id"))
    )
    return (
        _assign_run_ids(
            spread(close_pairs, *DRIVE_KEY),
            _lap_window(),
            "ahead_driver_id",
            "battle_no",
        )
        .groupBy(*DRIVE_KEY, "battle_no", "ahead_driver_id")
        .agg(
            *_lap_range_aggregates(),
            F.avg("interval").alias("mean_interval_s"),
            F.min("interval").alias("min_interval_s"),
        )
        .filter(F.col("laps") >= min_laps)
        .select(
            *DRIVE_KEY,
            "start_lap",
            "end_lap",
            "ahead_driver_id",
            "laps",
            "mean_interval_s",
            "min_interval_s",
        )
    )


def find_undercut_attempts(
    positions: DataFrame, window_laps: int = UNDERCUT_WINDOW_LAPS
) -> DataFrame:
    """Find pit stops made up to ``window_laps`` laps before the car ahead pitted, and whether each succeeded.

    Takes the output of :func:`get_lap_positions`. Each row carries the next few laps of its own drive, so a
    single join is enough: between cars in adjacent positions on the last lap before the stop.
    """
    lap = F.col("lapno")
    stop_lap = F.when(F.col("is_pit"), F.col("lapno"))
    position = F.col("position")
    offsets = range(1, window_laps + 3)
    lookahead = positions.withColumns(
        {
            "next_stop": F.coalesce(
                *(F.lead(stop_lap, offset).over(_lap_window()) for offset in offsets)
            ),
            "coming_laps": F.array(
                *(F.lead(lap, offset).over(_lap_window()) for offset in offsets)
            ),
            "coming_positions": F.array(
                *(F.lead(position, offset).over(_lap_window()) for offset in offsets)
            ),
        }
    )
    laps_to_stop = F.col("next_stop") - lap
    attackers = lookahead.filter(laps_to_stop == 1).withColumnRenamed(
        "next_stop", "pit_lap"
    )
    rivals = lookahead.filter(laps_to_stop.between(2, window_laps + 1)).select(
        "race_id",
        "lapno",
        _position_behind().alias("position"),
        F.col("driver_id").alias("rival_id"),
        F.col("next_stop").alias("rival_pit_lap"),
        _position_after("next_stop").alias("rival_position_after"),
    )
    return (
        attackers.join(rivals, ["race_id", "lapno", "position"])
        .withColumn("position_after", _position_after("rival_pit_lap"))
        .select(
            *DRIVE_KEY,
            *(
                "pit_lap",
                "rival_id",
                "rival_pit_lap",
                "position_after",
                "rival_position_after",
            ),
            (F.col("position_after") < F.col("rival_position_after")).alias(
                "succeeded"
            ),
        )
    )


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*DRIVE_KEY).orderBy("lapno", "position")


def _position_behind() -> Column:
    return F.try_add("position", F.lit(1))


def _position_after(lap_col: str) -> Column:
    lap_index = F.array_position("coming_laps", F.try_add(lap_col, F.lit(1)))
    return F.get("coming_positions", (lap_index - 1).cast("int"))


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, value_col: str, output_col: str
) -> DataFrame:
    """Number the runs of consecutive laps with the same value in ``value_col`` (gaps and islands)."""
    is_run_start = ~adjacent_lap_value(value_col, window, -1, "lapno").eqNullSafe(
        F.col(value_col)
    )
    return df.withColumn("starts_run", is_run_start).withColumn(
        output_col, F.count_if("starts_run").over(cumulative_window(window))
    )


def _lap_range_aggregates() -> list[Column]:
    return [
        F.min("lapno").alias("start_lap"),
        F.max("lapno").alias("end_lap"),
        F.count("*").alias("laps"),
    ]
