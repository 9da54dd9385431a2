"""Detect safety car (SC) and virtual safety car (VSC) laps from lap times, to label races with no recorded phases.

Under yellow the whole field slows at once, and more so under SC than VSC. Rain also slows the field, but sets in
gradually and shows in the tyre compounds. Features therefore measure the cars' slowdown against their own baseline
pace on each race lap and its neighbouring laps. One logistic regression classifies laps as yellow or green, and a
second classifies yellow laps as SC or VSC.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import clamp, row_no
from lapwise.functions.tyres import WET_COMPOUNDS
from lapwise.keys import drive_window, whole
from lapwise.models.learning import FORECAST_SEASON, with_chance_of
from lapwise.operators.yellows import covering_spans, yellow_spans
from lapwise.scaling.sizing import sized_shuffles
from lapwise.sources.workspace import materialize

GREEN, SAFETY_CAR, VIRTUAL = "green", "SC", "VSC"

# Lap time quantile used as a drive's baseline pace. It falls on a green lap even in races with many yellow phases.
_BASELINE_QUANTILE = 0.3
# Each threshold yields one feature: the fraction of cars whose relative slowdown exceeds it.
_SLOWDOWN_THRESHOLDS = (0.08, 0.2, 0.35, 0.5)
_NEIGHBOUR_LAPS = 2
# The features are fractions. Scaling them up keeps the coefficients small enough for the ridge penalty.
_SCALE = 10


def detect_yellow_laps(
    laps: DataFrame, phases: DataFrame, season: int = FORECAST_SEASON
) -> DataFrame:
    """Return the predicted ``guessed_label`` and the recorded ``label`` for each race lap in ``season``.

    Labels are ``green``, ``SC`` or ``VSC``, or null for other phase types. The models are trained on all labelled
    laps from earlier seasons. Predictions are null if there is no training data.
    """
    race_laps = _build_lap_features(laps.filter(F.col("season") <= season), phases)
    predictions = _predict_labels(
        race_laps.filter(F.col("season") < season),
        race_laps.filter(F.col("season") == season),
    )
    return predictions.select("race_id", "lap", "label", "guessed_label")


def detect_unrecorded_phases(laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Infer yellow phases from lap times for races with none recorded, training on races with recorded phases.

    Each phase has a ``type``, ``start_lap``, ``end_lap`` and ``confidence``, the mean yellow probability of its laps.
    """
    race_laps = _build_lap_features(laps, phases)
    predictions = _predict_labels(
        race_laps.filter("has_phases"), race_laps.filter("NOT has_phases")
    )
    yellow_laps = predictions.filter(F.col("guessed_label") != GREEN).withColumnRenamed(
        "guessed_label", "type"
    )
    phase_id = F.try_subtract(
        "lap", row_no(Window.partitionBy("race_id", "type").orderBy("lap"))
    )
    return (
        yellow_laps.withColumn("spell", phase_id)
        .groupBy("race_id", "type", "spell")
        .agg(
            F.min("lap").alias("start_lap"),
            F.max("lap").alias("end_lap"),
            F.avg("yellow").alias("confidence"),
        )
        .drop("spell")
    )


def _build_lap_features(laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Aggregate to one row per race lap, with the features of that lap and its neighbours in ``signs``."""
    baseline_pace = F.percentile("lap_time_s", _BASELINE_QUANTILE).over(
        whole(drive_window())
    )
    enriched = laps.withColumns(
        {
            # Cap at twice the baseline lap time. Anything slower is a stoppage, whose duration adds no information.
            "slowdown": clamp(F.try_divide("lap_time_s", baseline_pace) - 1, 0, 1),
            "in_pits": F.col("is_pit") | F.lag("is_pit", 1, False).over(drive_window()),
        }
    )
    is_wet = F.col("compound").isin(*WET_COMPOUNDS)
    flags = [
        *(F.col("slowdown") > threshold for threshold in _SLOWDOWN_THRESHOLDS),
        F.col("in_pits"),
        is_wet,
    ]
    features = F.array(
        *(
            F.avg("slowdown"),
            F.stddev_pop("slowdown"),
            F.min_by("slowdown", "position"),
        ),
        *(F.avg(flag.cast("double")) for flag in flags),
    )
    race_laps = enriched.groupBy("race_id", "lap", "season").agg(features.alias("own"))
    window = Window.partitionBy("race_id").orderBy("lap")
    padding = F.array_repeat(F.lit(0.0), F.size("own"))
    lag_features = (
        F.coalesce(F.lag("own", offset).over(window), padding)
        for offset in range(-_NEIGHBOUR_LAPS, _NEIGHBOUR_LAPS + 1)
    )
    labelled = race_laps.join(yellow_spans(phases), "race_id", "left").select(
        *("race_id", "lap", "season"),
        F.concat(*lag_features, F.array((F.col("lap") == 1).cast("double"))).alias(
            "signs"
        ),
        _label().alias("label"),
        F.isnotnull("yellow_spans").alias("has_phases"),
    )
    with sized_shuffles(laps):
        return materialize(labelled)


def _label() -> Column:
    phase_types = covering_spans().type
    return (
        F.when(F.coalesce(F.array_size(phase_types), F.lit(0)) == 0, GREEN)
        .when(F.array_contains(phase_types, SAFETY_CAR), SAFETY_CAR)
        .when(F.array_contains(phase_types, VIRTUAL), VIRTUAL)
    )


def _predict_labels(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    features = array_to_vector(F.transform("signs", lambda x: x * _SCALE))
    label = F.col("label")
    train_df, predict_df = (
        df.withColumn("features", features)
        for df in (train_df.dropna(subset="label"), predict_df)
    )
    scored = with_chance_of(label != GREEN, train_df, predict_df, "yellow")
    scored = with_chance_of(
        label == SAFETY_CAR, train_df.filter(label != GREEN), scored, "safety_car"
    )
    phase_type = F.when(F.col("safety_car") >= 0.5, SAFETY_CAR).otherwise(VIRTUAL)
    return scored.withColumn(
        "guessed_label",
        F.when(F.col("yellow") < 0.5, GREEN).when(F.col("yellow") >= 0.5, phase_type),
    )
