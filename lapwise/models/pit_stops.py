"""Predict each lap's pit stop probability using only information available at the start of the lap."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.tyres import DRY_COMPOUNDS, WET_COMPOUNDS
from lapwise.keys import DRIVE_KEY, LAP_KEY
from lapwise.models.learning import FORECAST_SEASON, with_probability
from lapwise.operators.races import select_race_details
from lapwise.sources.workspace import materialize

# Teams react to a yellow phase within this many laps of its start.
_REACTION_LAPS = 3
# Number of bins across the planned distance, used for both race progress and tyre age.
_RACE_PROGRESS_BINS = 16


def build_race_context(races: DataFrame, phases: DataFrame) -> list[DataFrame]:
    """Build the per-race tables that must be joined to the laps passed to :func:`forecast_pit_stops`.

    Phases that start on the same lap of a race are aggregated into a single entry.
    """
    phases_by_lap = phases.groupBy("race_id", "startlap").agg(
        F.bool_or(F.col("type") == "SC").alias("is_safety_car")
    )
    phase_starts = phases_by_lap.groupBy("race_id").agg(
        F.collect_list(F.struct("startlap", "is_safety_car")).alias("phase_starts")
    )
    return [select_race_details(races, "nolapsplanned"), phase_starts]


def forecast_pit_stops(laps: DataFrame, season: int = FORECAST_SEASON) -> DataFrame:
    """Add ``pit_probability`` to the clean laps of ``season``, training only on those of earlier seasons.

    The model is a logistic regression on a few one-hot encoded categorical features. Training laps are first
    aggregated by feature combination, so the fit iterates over a table of bounded size regardless of the number
    of laps.
    """
    features = _feature_columns()
    terms = F.array(
        *(F.concat_ws(" ", F.lit(name), name) for name in features if name != "stops"),
        F.concat_ws(" ", F.lit("stops"), "stops", F.lit("by"), "progress"),
    )
    training_counts = materialize(
        laps.filter(F.col("season") < season)
        .withColumns(features)
        .groupBy(*features)
        .agg(
            terms.alias("terms"),
            F.count("*").alias("trials"),
            F.count_if("is_pit").alias("events"),
        )
    )
    laps_to_score = (
        laps.filter(F.col("season") == season)
        .withColumns(features)
        .withColumn("terms", terms)
    )
    encoder = CountVectorizer(inputCol="terms", outputCol="features").fit(
        training_counts
    )
    scored = with_probability(
        encoder.transform(training_counts),
        encoder.transform(laps_to_score),
        "pit_probability",
    )
    return scored.select(*LAP_KEY, "driver_id", "is_pit", "pit_probability")


def _feature_columns() -> dict[str, Column]:
    # A range frame, unlike a row frame, also excludes duplicate records of the current lap.
    prior_laps_window = (
        Window.partitionBy(*DRIVE_KEY)
        .orderBy("lap")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lap = F.col("lap").cast("double")
    planned_laps = F.when(F.col("nolapsplanned") > 0, F.col("nolapsplanned"))
    changed_tyres = F.col("is_pit") | (F.col("nextcompound") != "")
    last_change_lap = F.coalesce(
        F.max(F.when(changed_tyres, lap)).over(prior_laps_window), F.lit(0)
    )
    recent_phase = F.array_max(
        F.filter(
            "phase_starts",
            lambda phase: (lap - phase.startlap).between(1, _REACTION_LAPS),
        )
    )
    return {
        "progress": _bucketize(
            lap / planned_laps * _RACE_PROGRESS_BINS, _RACE_PROGRESS_BINS
        ),
        "stops": _bucketize(F.count_if(changed_tyres).over(prior_laps_window), 2),
        "wear": _bucketize(
            F.coalesce("tireage", lap - last_change_lap)
            / planned_laps
            * _RACE_PROGRESS_BINS,
            _RACE_PROGRESS_BINS * 3 // 4,
        ),
        "tyre": F.array_position(
            F.lit([*DRY_COMPOUNDS, *WET_COMPOUNDS]), F.col("compound")
        ),
        "distance": _bucketize(planned_laps / 10, 8),
        "yellow": (lap - recent_phase.startlap).cast("int")
        * F.when(recent_phase.is_safety_car, 1).otherwise(-1),
    }


def _bucketize(value: Column, linear_limit: int) -> Column:
    """Bin values into unit-width buckets up to ``linear_limit`` and log2 buckets above it, where data is sparse."""
    log_scaled = linear_limit + F.log2(value / linear_limit)
    return F.floor(
        F.when(value > linear_limit, log_scaled).when(value < 0, 0).otherwise(value)
    )
