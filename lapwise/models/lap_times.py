"""Forecast a season's race lap times from qualifying, circuit and tyre features."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import clamp, positive_or_null
from lapwise.functions.tyres import DRY_COMPOUNDS, WET_COMPOUNDS
from lapwise.keys import DRIVE_KEY, LAP_KEY
from lapwise.models.learning import FORECAST_SEASON, one_hot, with_vector
from lapwise.operators.pace import get_best_qualifying_laps
from lapwise.operators.races import select_race_details
from lapwise.scaling.joins import join_per_drive, join_summary
from lapwise.sources.workspace import materialize

# Log-scale deviation from the drive's median at which a training lap's weight is halved.
HALF_WEIGHT_DEVIATION = 0.05
# Soft cap on the log-scale qualifying gap to the field, as larger gaps are less predictive of race pace.
_MAX_QUALIFYING_GAP = 0.1
# Just enough L2 regularization to handle collinear features.
_RIDGE_PENALTY = 1e-6


def forecast_lap_times(
    green_laps: DataFrame,
    races: DataFrame,
    qualifyings: DataFrame,
    season: int = FORECAST_SEASON,
    half_weight_deviation: float = HALF_WEIGHT_DEVIATION,
) -> DataFrame:
    """Add ``pred_lap_s`` to the green laps of ``season``, training only on those of earlier seasons.

    Each race's baseline is the circuit's median lap time, falling back to an estimate from track length. A log-scale
    linear regression then adjusts the baseline for qualifying pace, tyres and fuel load. Missing feature values
    contribute nothing. All earlier laps are used for training, but those far from their drive's median or from the
    baseline, such as after a stoppage or a timing fault, are downweighted.
    """
    drive_median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY lap_time_s)"
    ).over(Window.partitionBy(*DRIVE_KEY))
    laps = materialize(
        green_laps.filter(F.col("season") <= season).select(
            *LAP_KEY,
            "driver_id",
            "season",
            "lap_time_s",
            "compound",
            "tireage",
            drive_median.alias("typical_s")
        )
    )
    is_training = F.col("season") < season
    output_cols = [*LAP_KEY, "driver_id", "lap_time_s"]
    best_laps = get_best_qualifying_laps(qualifyings).select(*DRIVE_KEY, "best_quali_s")
    baselines = _compute_race_baselines(laps.filter(is_training), races, best_laps)
    if baselines is None:
        return laps.select(*output_cols, F.lit(None).cast("double").alias("pred_lap_s"))

    lap_features = with_vector(
        join_per_drive(laps, optional=[materialize(baselines), best_laps]),
        _feature_columns(),
    )
    label = _log_ratio("lap_time_s", "baseline_s")
    weight = 1 / (
        1
        + (_log_ratio("lap_time_s", "typical_s") / half_weight_deviation) ** 2
        + label**2
    )
    regression = GeneralizedLinearRegression(
        family="gaussian", weightCol="weight", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(
        lap_features.filter(is_training).withColumns({"label": label, "weight": weight})
    )
    forecast = F.coalesce(
        positive_or_null(F.col("baseline_s") * F.exp("prediction")), "baseline_s"
    )
    return model.transform(lap_features.filter(~is_training)).select(
        *output_cols, forecast.alias("pred_lap_s")
    )


def _compute_race_baselines(
    past_laps: DataFrame, races: DataFrame, best_laps: DataFrame
) -> DataFrame | None:
    race_details = select_race_details(
        races,
        "location",
        "nolapsplanned",
        positive_or_null("tracklength").alias("metres"),
    )
    race_medians = (
        past_laps.groupBy("race_id")
        .agg(_approx_median(F.col("typical_s")).alias("lap_s"))
        .join(race_details, "race_id")
    )
    median_lap_s, seconds_per_metre = race_medians.agg(
        _approx_median(F.col("lap_s")), _approx_median(F.col("lap_s") / F.col("metres"))
    ).first()
    if median_lap_s is None:
        return None
    circuit_medians = race_medians.groupBy("location").agg(
        _approx_median(F.col("lap_s")).alias("circuit_s")
    )
    qualifying_medians = best_laps.groupBy("race_id").agg(
        _approx_median(F.col("best_quali_s")).alias("field_quali_s")
    )
    baseline = F.coalesce(
        "circuit_s",
        clamp(
            F.col("metres") * F.lit(seconds_per_metre),
            median_lap_s / 4,
            median_lap_s * 4,
        ),
        F.lit(median_lap_s),
    )
    planned_laps = positive_or_null("nolapsplanned")
    distance = F.coalesce(
        planned_laps,
        F.lit(race_details.agg(_approx_median(planned_laps)).first()[0] or 1),
    ).alias("distance")
    return (
        join_summary(race_details, circuit_medians, "location", "left")
        .join(qualifying_medians, "race_id", "left")
        .select(
            "race_id",
            planned_laps.alias("nolapsplanned"),
            distance,
            "field_quali_s",
            baseline.alias("baseline_s"),
        )
    )


def _feature_columns() -> list[Column]:
    """Return the feature expressions, with lap counts normalized by race distance.

    ``asinh`` compresses outliers while leaving typical values nearly unchanged.
    """
    compound_flags = one_hot("compound", DRY_COMPOUNDS + WET_COMPOUNDS)
    tyre_age, progress = (
        F.asinh(F.col(name) / F.col("distance") / 2) for name in ("tireage", "lap")
    )
    return [
        F.isnull("field_quali_s"),
        F.asinh(_log_ratio("field_quali_s", "baseline_s")),
        F.tanh(_log_ratio("best_quali_s", "field_quali_s") / _MAX_QUALIFYING_GAP),
        progress,
        F.isnull("nolapsplanned"),
        # The gap between race and qualifying pace depends on fuel load and lap length.
        *(
            F.when(F.isnotnull("field_quali_s"), F.log(name))
            for name in ("distance", "baseline_s")
        ),
        F.log("distance") * progress,
        F.log("distance") * tyre_age,
        F.isnull("tireage"),
        tyre_age,
        *compound_flags,
        *(F.when(on_compound, tyre_age) for on_compound in compound_flags),
    ]


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _log_ratio(numerator_col: str, denominator_col: str) -> Column:
    return F.log(numerator_col) - F.log(denominator_col)
