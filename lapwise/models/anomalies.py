"""Flag drives whose lap traces suggest a damaged car or faulty timing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import (
    DRIVE_KEY,
    LAP_ORDER,
    drive_window,
    stint_window,
    cumulative_window,
    whole,
)
from lapwise.operators.audits import MAX_DRIFT_S, with_clock_drift
from lapwise.operators.stints import MIN_RELIABLE_FIT_LAPS, number_stints
from lapwise.operators.yellows import green_laps
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# Residual thresholds, as fractions of the expected lap time.
SLOW_LAP_RATIO = 0.02
IMPOSSIBLY_FAST_RATIO = -0.05
MISSED_CROSSING_RATIO = 0.8
# Consecutive slow laps that indicate damage. Traffic or a driver error only affects a lap or two.
DAMAGE_LAPS = 4
# Minimum number of cars on a lap for their median to reflect track conditions.
MIN_FIELD_SIZE = 3
# Consecutive identical lap times between two cars needed to rule out coincidence.
COPIED_LAPS = 4


def detect_anomalous_drives(tagged_laps: DataFrame) -> DataFrame:
    """Return one row per drive with anomalies not explained by stops, yellow phases, tyre wear or track conditions.

    ``reasons`` lists the detected anomalies:

    - ``sustained_slow_running``: several consecutive slow laps, suggesting damage;
    - ``impossibly_fast_lap``: a lap far quicker than the car could go;
    - ``missed_crossing``: a lap about twice as long as expected, while the field ran normally;
    - ``clock_mismatch``: a race time that is inconsistent with the lap times;
    - ``copied_times``: several consecutive lap times identical to another car's. Both cars are flagged.

    ``suspect`` is 'damage' if only the first applies, otherwise 'timing'. ``first_lap`` is the first lap to
    investigate, and ``unexplained_s`` is the net time lost on outlier laps.
    """
    residual_ratio = F.col("residual_s") / F.col("expected_lap_s")
    is_slow = residual_ratio.between(SLOW_LAP_RATIO, MISSED_CROSSING_RATIO)
    window = drive_window()
    laps_with_runs = (
        _compute_residuals(tagged_laps)
        .withColumn("green_no", F.row_number().over(window))
        .withColumn(
            "last_normal",
            F.max(F.when(is_slow, 0).otherwise(F.col("green_no"))).over(
                cumulative_window(window)
            ),
        )
        .withColumn("slow_run", F.col("green_no") - F.col("last_normal"))
        .withColumn(
            "run_start",
            F.max(F.when(F.col("slow_run") == 1, F.col("lap"))).over(
                cumulative_window(window)
            ),
        )
    )
    is_damaged = F.col("slow_run") >= DAMAGE_LAPS
    timing_checks = {
        "impossibly_fast_lap": residual_ratio < IMPOSSIBLY_FAST_RATIO,
        "missed_crossing": residual_ratio > MISSED_CROSSING_RATIO,
        "clock_mismatch": F.abs("drift_s") > MAX_DRIFT_S,
        "copied_times": F.col("is_copied"),
    }
    has_timing_fault = F.coalesce(F.greatest(*timing_checks.values()), F.lit(False))
    all_checks = {"sustained_slow_running": is_damaged, **timing_checks}
    return (
        laps_with_runs.groupBy(*DRIVE_KEY)
        .agg(
            F.when(F.bool_or(has_timing_fault), "timing")
            .otherwise("damage")
            .alias("suspect"),
            F.concat_ws(
                ",",
                *(F.when(F.bool_or(check), name) for name, check in all_checks.items())
            ).alias("reasons"),
            F.min(
                F.when(is_damaged, F.col("run_start")).when(
                    has_timing_fault, F.col("lap")
                )
            ).alias("first_lap"),
            F.count("*").alias("green_laps"),
            F.max("slow_run").cast("long").alias("longest_slow_run"),
            F.count_if(has_timing_fault).alias("faulty_laps"),
            F.sum(
                F.when(
                    F.abs(residual_ratio) >= SLOW_LAP_RATIO, F.col("residual_s")
                ).otherwise(0.0)
            ).alias("unexplained_s"),
        )
        .filter(F.col("reasons") != "")
    )


def _compute_residuals(tagged_laps: DataFrame) -> DataFrame:
    """Compute each green lap's residual after removing the stint trend and any field-wide slowdown on that lap.

    The trend uses the median lap-to-lap change as its slope and the lower quartile of the detrended times as its
    intercept. Unlike a least-squares fit, this is robust to a car slowing down partway through a stint.
    """
    full_stint_window = whole(stint_window())
    lap_time = F.col("lap_time_s")
    detrended = lap_time - F.col("slope") * F.col("lap")
    trend = F.percentile(detrended, 0.25).over(full_stint_window) + F.col(
        "slope"
    ) * F.col("lap")
    recent_times = [
        F.lag(lap_time, offset).over(drive_window()) for offset in range(COPIED_LAPS)
    ]
    hashed_laps = tagged_laps.withColumn(
        "trace", F.when(recent_times[-1].isNotNull(), F.xxhash64("lap", *recent_times))
    )
    laps = materialize(
        green_laps(number_stints(with_clock_drift(hashed_laps)))
        .withColumn("step", lap_time - adjacent_lap_value(lap_time, stint_window(), -1))
        .withColumn(
            "slope",
            F.coalesce(F.percentile("step", 0.5).over(full_stint_window), F.lit(0.0)),
        )
        .withColumn(
            "trend_s",
            F.when(
                F.count("*").over(full_stint_window) >= MIN_RELIABLE_FIT_LAPS, trend
            ),
        )
        .select(*DRIVE_KEY, *LAP_ORDER, "lap_time_s", "trend_s", "drift_s", "trace")
    )
    duplicate_traces = (
        laps.groupBy("race_id", "lap", "trace")
        .agg((F.min("driver_id") < F.max("driver_id")).alias("is_copied"))
        .filter("is_copied")
    )
    field_losses = (
        laps.groupBy("race_id", "lap")
        .agg(
            F.percentile_approx(lap_time - F.col("trend_s"), 0.5).alias("field_loss_s"),
            F.count("trend_s").alias("cars"),
        )
        .filter(F.col("cars") >= MIN_FIELD_SIZE)
    )
    # Allow for field-wide slowdowns, such as rain or an unrecorded yellow. The adjustment is capped at the car's own
    # time loss so that a car that did not slow down is not flagged as too fast.
    field_adjustment = F.greatest(
        F.least(lap_time - F.col("trend_s"), F.coalesce("field_loss_s", F.lit(0.0))),
        F.lit(0.0),
    )
    return (
        join_summary(
            join_summary(laps, duplicate_traces, ["race_id", "lap", "trace"], "left"),
            field_losses,
            ["race_id", "lap"],
            "left",
        )
        .withColumn(
            "expected_lap_s",
            F.when(F.col("trend_s") > 0, F.col("trend_s") + field_adjustment),
        )
        .withColumn("residual_s", lap_time - F.col("expected_lap_s"))
    )
