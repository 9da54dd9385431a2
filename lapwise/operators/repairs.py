"""Impute missing archive values: lap times from race times, and pit stop durations from lap times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.functions.numbers import parse_decimal, positive_or_null
from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import DRIVE_KEY, LAP_KEY, STORED_LAP_KEY, drive_window, whole
from lapwise.scaling import quantiles
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# Time differences at or below this threshold are treated as rounding error.
_MIN_LAP_TIME_S = 1e-6


def compute_lap_time_repairs(laps: DataFrame) -> DataFrame:
    """Return one row per stored lap with an invalid time, and per missing lap directly before a stored one.

    ``lap_time_s`` is the lap's end time minus its start time, or null if either is unknown. The start is the previous
    lap's race time. The end is the lap's own race time, falling back to the next lap's race time minus its lap time.
    Only stored values are used, so errors do not propagate. ``old_laptime`` holds the invalid text, and missing laps
    have a null ``position``. Laps are deduplicated by keeping the best position.
    """
    lap = F.col("lapno")
    lap_window = Window.partitionBy(*DRIVE_KEY).orderBy("lapno", "position")
    deduplicated = (
        laps.filter((lap >= 1) & F.col("driver_id").isNotNull())
        .select(
            *STORED_LAP_KEY,
            *("driver_id", "laptime"),
            positive_or_null(parse_decimal("laptime")).alias("took_s"),
            positive_or_null(parse_decimal("racetime")).alias("ended_s"),
        )
        .withColumn("repeated", F.lag(lap).over(lap_window).eqNullSafe(lap))
        .filter(~F.col("repeated"))
    )
    start_time = F.col("ended_s") - F.col("took_s")
    with_adjacent = deduplicated.withColumns(
        {
            "last_lap": F.lag(lap, 1, 0).over(lap_window),
            "last_ended_s": F.lag("ended_s", 1, 0.0).over(lap_window),
            "next_began_s": adjacent_lap_value(start_time, lap_window, 1, "lapno"),
        }
    )

    def build_repair(
        lapno: Column, position: Column, end_time: Column, old_laptime: Column
    ) -> Column:
        lap_time = end_time - F.when(
            F.col("last_lap") == lapno - 1, F.col("last_ended_s")
        )
        recovered = F.when(lap_time > _MIN_LAP_TIME_S, lap_time).alias("lap_time_s")
        return F.struct(
            lapno.alias("lapno"),
            position.alias("position"),
            recovered,
            old_laptime.alias("old_laptime"),
        )

    invalid_lap = build_repair(
        lap, F.col("position"), F.coalesce("ended_s", "next_began_s"), F.col("laptime")
    )
    missing_lap = build_repair(
        lap - 1, F.lit(None).cast("long"), start_time, F.lit(None).cast("string")
    )
    repairs = F.array(
        F.when(F.isnull("took_s"), invalid_lap),
        F.when(F.col("last_lap") < lap - 1, missing_lap),
    )
    return with_adjacent.select(*DRIVE_KEY, F.inline(F.array_compact(repairs)))


def apply_repairs(laps: DataFrame, repairs: DataFrame) -> DataFrame:
    """Update stored laps with the times from :func:`compute_lap_time_repairs`. Missing laps are not inserted."""
    recovered = repairs.dropna(subset=["position", "lap_time_s"]).select(
        *STORED_LAP_KEY, "lap_time_s"
    )
    laptime_text = F.coalesce(F.round("lap_time_s", 9).cast("string"), "laptime")
    return (
        laps.join(recovered, STORED_LAP_KEY, "left")
        .withColumn("laptime", laptime_text)
        .select(*laps.columns)
    )


def estimate_unrecorded_pit_stops(
    tagged_laps: DataFrame, default_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Return tyre changes with no recorded stop duration, each with an estimated duration and its ``source``.

    A tyre change is a lap that has a next compound or is followed by a lower tyre age. The estimate is the in-lap plus
    the out-lap minus two median laps (``laps``). If a yellow phase or another stop would distort that, it falls back
    to the race's median stop duration (``race``), then to ``default_s`` (``default``).
    """
    window = drive_window()
    lap_time = F.col("lap_time_s")
    changes_tyres = (F.col("nextcompound") != "") | (
        adjacent_lap_value("tireage", window, 1) < F.col("tireage")
    )
    is_normal_lap = ~F.col("is_pit") & ~F.col("changes_tyres") & ~F.col("under_fcy")
    loss = (
        lap_time
        + adjacent_lap_value(F.when(is_normal_lap, lap_time), window, 1)
        - 2 * F.percentile(lap_time, 0.5).over(whole(window))
    )
    stops = materialize(
        tagged_laps.withColumn("changes_tyres", F.coalesce(changes_tyres, F.lit(False)))
        .withColumns(
            {
                "out_lap_s": adjacent_lap_value(lap_time, window, 1),
                "loss_s": F.when(~F.col("under_fcy"), loss),
            }
        )
        .filter(F.col("is_pit") | F.col("changes_tyres"))
        .select(
            *LAP_KEY,
            "driver_id",
            "is_pit",
            "pitstopduration",
            lap_time.alias("in_lap_s"),
            "out_lap_s",
            "loss_s",
        )
    )
    recorded = stops.filter("is_pit").select("race_id", "pitstopduration")
    race_medians = quantiles.aggregate_with_quantiles(
        recorded, ["race_id"], [F.count("*")], {"race_s": ("pitstopduration", 0.5)}
    )
    estimates = {
        "laps": F.when(F.col("loss_s") > _MIN_LAP_TIME_S, F.col("loss_s")),
        "race": F.col("race_s"),
        "default": F.lit(float(default_s)),
    }
    return join_summary(
        stops.filter(~F.col("is_pit")), race_medians, "race_id", "left"
    ).select(
        *LAP_KEY,
        *("driver_id", "in_lap_s", "out_lap_s"),
        F.coalesce(*estimates.values()).alias("est_duration_s"),
        F.coalesce(
            *(F.when(value.isNotNull(), source) for source, value in estimates.items())
        ).alias("source"),
    )
