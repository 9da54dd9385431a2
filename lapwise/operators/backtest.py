"""Backtest stint models against the races they were fitted on."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.lines import (
    DEFAULT_PIT_LOSS_S,
    predict_driving_time,
    fit_line,
    predict_lap_time,
    stint_pit_loss,
)
from lapwise.functions.numbers import percent_over, root_mean_square, row_no
from lapwise.keys import (
    DRIVE_KEY,
    STINT_KEY,
    drive_window,
    stint_window,
    cumulative_window,
    whole,
)
from lapwise.operators.races import with_race
from lapwise.operators.scoring import predicted_total
from lapwise.operators.stints import pace_lap_index, with_stint_median
from lapwise.scaling import quantiles
from lapwise.sources.workspace import materialize

MIN_HOLDOUT_LAPS = 6


def total_time_error(
    predicted: str = "pred_total_s", actual: str = "actual_total_s"
) -> dict[str, Column]:
    """Return column expressions for the race time prediction error, in seconds and as a percentage."""
    return {
        "diff_s": F.col(predicted) - F.col(actual),
        "diff_pct": percent_over(predicted, actual),
    }


def backtest_totals(stints: DataFrame, index_origin: int = 0) -> DataFrame:
    """Compare each drive's actual race time with the total predicted by its stint models.

    The actual time is the sum of the clean lap times; the stored race time is not used.
    """
    totals = stints.groupBy(*DRIVE_KEY, "driver_code").agg(
        F.min("start_lap").alias("first_lap"),
        F.max("end_lap").alias("last_lap"),
        F.sum("total_laps").alias("laps"),
        F.count("*").alias("stints"),
        F.sum("total_s").alias("actual_total_s"),
        predicted_total(index_origin).alias("pred_total_s"),
    )
    return totals.withColumns(total_time_error())


def actual_vs_predicted(
    indexed_laps: DataFrame,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
    index_origin: int = 0,
) -> DataFrame:
    """Pair each drive's nth clean lap with its nth predicted lap, and compute cumulative race times for both.

    Expects laps with a ``fit_index``. Fitting with window functions avoids joining the coefficients back to the laps.
    """
    by_stint = whole(stint_window())
    by_drive = drive_window()
    base_pace, deg_rate = fit_line("fit_index", over=by_stint)
    is_last_stint = F.last("ends_drive").over(by_stint)
    pit_duration = F.last("pitstopduration").over(by_stint)
    fitted = indexed_laps.withColumns(
        {
            "base_pace": base_pace,
            "deg_rate": deg_rate,
            "total_laps": F.count("*").over(by_stint),
            "pit_loss": stint_pit_loss(is_last_stint, pit_duration, default_pit_loss_s),
        }
    )
    return fitted.withColumn(
        "pred_lap_s", predict_lap_time("stint_lap", index_origin)
    ).select(
        *DRIVE_KEY,
        row_no(by_drive).alias("lap_seq"),
        *("lap", "stint_no", "stint_lap", "lap_time_s", "pred_lap_s"),
        (F.col("lap_time_s") - F.col("pred_lap_s")).alias("residual_s"),
        F.sum("lap_time_s")
        .over(cumulative_window(by_drive))
        .alias("actual_race_time_s"),
        F.sum("pred_lap_s").over(cumulative_window(by_drive)).alias("pred_race_time_s"),
    )


def roll_up_errors(totals: DataFrame, races: DataFrame) -> DataFrame:
    """Aggregate the errors from :func:`backtest_totals` by season and circuit, by season, and overall."""
    levels = F.array(
        F.struct(F.lit("location").alias("level"), "season", "location"),
        F.struct(
            F.lit("season").alias("level"), "season", F.lit(None).alias("location")
        ),
        F.struct(
            F.lit("all").alias("level"),
            F.lit(None).alias("season"),
            F.lit(None).alias("location"),
        ),
    )
    errors = with_race(totals, races, "season", "location").select(
        F.inline(levels), "diff_s", "diff_pct", F.abs("diff_pct").alias("abs_pct")
    )
    group_cols = ["level", "season", "location"]
    summary = quantiles.aggregate_with_quantiles(
        materialize(errors),
        group_cols,
        [
            F.count("*").alias("drives"),
            F.avg("diff_pct").alias("mean_diff_pct"),
            root_mean_square("diff_s").alias("rmse_s"),
        ],
        {"median_abs_pct": ("abs_pct", 0.5), "p90_abs_pct": ("abs_pct", 0.9)},
    )
    return summary.select(
        *group_cols,
        "drives",
        "mean_diff_pct",
        "median_abs_pct",
        "p90_abs_pct",
        "rmse_s",
    )


def holdout_backtest(
    pace_laps: DataFrame, min_laps: int = MIN_HOLDOUT_LAPS
) -> DataFrame:
    """Train on the first two thirds of each stint and evaluate on the rest against a mean-pace baseline."""
    by_stint = whole(stint_window())
    index = F.col("fit_index")
    lap_time = F.col("lap_time_s")
    is_train = index * 3 <= F.col("fit_laps") * 2
    base_pace, deg_rate = fit_line(F.when(is_train, index), over=by_stint)
    fitted = (
        pace_laps.withColumn("fit_laps", F.count("*").over(by_stint))
        .filter(F.col("fit_laps") >= min_laps)
        .withColumns(
            {
                "base_pace": base_pace,
                "deg_rate": deg_rate,
                "flat_pace": F.avg(F.when(is_train, lap_time)).over(by_stint),
            }
        )
    )
    error = F.when(~is_train, F.col("base_pace") + F.col("deg_rate") * index - lap_time)
    return fitted.groupBy(*STINT_KEY).agg(
        F.count_if(is_train).alias("train_laps"),
        F.count_if(~is_train).alias("test_laps"),
        F.max("base_pace").alias("base_pace"),
        F.max("deg_rate").alias("deg_rate"),
        F.avg(error).alias("bias_s"),
        F.avg(F.abs(error)).alias("mae_s"),
        F.avg(F.when(~is_train, F.abs(F.col("flat_pace") - lap_time))).alias(
            "flat_mae_s"
        ),
    )


def sweep_parameters(
    stint_laps: DataFrame,
    cutoffs_s: Sequence[int] = (1, 2, 3, 5),
    default_pit_losses_s: Sequence[int] = (0, 22, 25),
    index_origins: Sequence[int] = (0, 1),
) -> DataFrame:
    """Compute the overall backtest error for every parameter combination in a single pass over the laps.

    Only the outlier cutoff affects the fits, so one model is fitted per cutoff in the same aggregation. A drive's
    total is linear in the other two parameters, so they are applied after the laps are aggregated.
    """
    cutoffs = list(enumerate(cutoffs_s))
    indexed_laps = with_stint_median(stint_laps).withColumns(
        {f"index_{i}": pace_lap_index(cutoff)[0] for i, cutoff in cutoffs}
    )

    prediction_exprs = {}
    for i, _ in cutoffs:
        base_pace, deg_rate = fit_line(f"index_{i}")
        prediction_exprs[f"driving_{i}"] = predict_driving_time(
            F.count("*"), base_pace, deg_rate
        )
        prediction_exprs[f"per_origin_{i}"] = deg_rate * F.count("*")
    is_tyre_change = F.col("ends_stint") & ~F.col("ends_drive")
    agg_exprs = {
        "actual_total_s": F.sum("lap_time_s"),
        "recorded_loss_s": F.sum(
            F.when(
                is_tyre_change & F.col("is_pit"), F.col("pitstopduration")
            ).otherwise(0.0)
        ),
        "unrecorded_stops": F.count_if(is_tyre_change & ~F.col("is_pit")),
        **prediction_exprs,
    }
    drives = (
        indexed_laps.groupBy(*STINT_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy(*DRIVE_KEY)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )

    grid_predictions = [
        F.struct(
            F.lit(cutoff).cast("long").alias("cut_s"),
            F.lit(pit_loss).cast("long").alias("default_pit_loss_s"),
            F.lit(origin).cast("long").alias("index_origin"),
            (
                F.col(f"driving_{i}")
                + F.col(f"per_origin_{i}") * origin
                + F.col("recorded_loss_s")
                + F.col("unrecorded_stops") * pit_loss
            ).alias("pred_total_s"),
        )
        for (i, cutoff), pit_loss, origin in product(
            cutoffs, default_pit_losses_s, index_origins
        )
    ]
    return (
        drives.select("actual_total_s", F.inline(F.array(*grid_predictions)))
        .withColumns(total_time_error())
        .groupBy("cut_s", "default_pit_loss_s", "index_origin")
        .agg(
            F.count("*").alias("drives"),
            F.avg("diff_pct").alias("mean_diff_pct"),
            F.avg(F.abs("diff_pct")).alias("mean_abs_pct"),
            root_mean_square("diff_s").alias("rmse_s"),
        )
    )
