"""Predict lap times and race times from fitted or manually defined stint models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.lines import (
    effective_pit_loss,
    predict_driving_time,
    predict_lap_time,
)
from lapwise.functions.numbers import is_finite, row_no
from lapwise.keys import DRIVE_KEY, PLAN_KEY, earlier, cumulative_window
from lapwise.operators.pace import RANK_TOLERANCE_S
from lapwise.scaling.running import rank_with_tolerance


def predict_laps(
    models: DataFrame, group_cols: Sequence[str] = DRIVE_KEY, index_origin: int = 0
) -> DataFrame:
    """Return one row per predicted lap, with the cumulative race time. ``group_cols`` identifies a stint sequence.

    Stints with no laps are ignored, including their pit loss. Stints are repartitioned before being exploded into laps.
    """
    lap_window = Window.partitionBy(*group_cols).orderBy("stint_no", "stint_lap")
    return (
        _filter_nonempty_stints(models)
        .repartition(*group_cols)
        .withColumn(
            "stint_lap", F.explode(F.sequence(F.lit(1).cast("long"), "total_laps"))
        )
        .withColumn("pred_lap_s", predict_lap_time("stint_lap", index_origin))
        .select(
            *group_cols,
            row_no(lap_window).alias("lap_seq"),
            "stint_no",
            "stint_lap",
            "pred_lap_s",
            F.sum("pred_lap_s")
            .over(cumulative_window(lap_window))
            .alias("pred_race_time_s"),
        )
    )


def predicted_total(index_origin: int = 0) -> Column:
    """Return an aggregate expression for the total race time of stint models, without exploding them into laps."""
    return F.sum(predict_driving_time(index_origin=index_origin) + effective_pit_loss())


def predict_totals(
    models: DataFrame, group_cols: Sequence[str] = DRIVE_KEY, index_origin: int = 0
) -> DataFrame:
    """Return the stint count, lap count and predicted race time of each stint sequence."""
    return (
        _filter_nonempty_stints(models)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("stints"),
            F.sum("total_laps").alias("laps"),
            predicted_total(index_origin).alias("pred_total_s"),
        )
    )


def rank_plans(plans: DataFrame) -> DataFrame:
    """Rank a driver's plans of equal distance by total time. Equal totals share a rank."""
    totals = predict_totals(plans, PLAN_KEY).filter(is_finite("pred_total_s"))
    ranked = rank_with_tolerance(
        totals,
        [*DRIVE_KEY, "laps"],
        "plan_no",
        "pred_total_s",
        "plan_rank",
        RANK_TOLERANCE_S,
    )
    return ranked.select(
        *totals.columns,
        "plan_rank",
        (F.col("pred_total_s") - F.col("best")).alias("behind_best_s"),
    )


def plan_deviation(laps: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute how far a drive's completed laps deviate from each of its plans, matching laps by lap number.

    Each lap is joined to the planned stint that contains it, so plans are never exploded into laps.
    """
    plan_window = Window.partitionBy(*PLAN_KEY).orderBy("stint_no")
    planned_stints = _filter_nonempty_stints(plans).withColumn(
        "laps_before",
        F.coalesce(F.sum("total_laps").over(earlier(plan_window)), F.lit(0)),
    )
    deviation = F.col("lap_time_s") - predict_lap_time("stint_lap")
    return (
        laps.select(*DRIVE_KEY, "lap", "lap_time_s")
        .join(planned_stints, DRIVE_KEY)
        .withColumn("stint_lap", F.try_subtract("lap", "laps_before"))
        .filter(F.col("stint_lap").between(1, F.col("total_laps")))
        .groupBy(*PLAN_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.max("lap").alias("last_lap"),
            F.sum(deviation).alias("behind_plan_s"),
            F.avg(F.abs(deviation)).alias("mae_s"),
        )
    )


def _filter_nonempty_stints(models: DataFrame) -> DataFrame:
    return models.filter(F.col("total_laps") > 0)
