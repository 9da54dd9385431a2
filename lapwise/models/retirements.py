"""Predict each starter's retirement probability from historical engine, team, circuit and driver rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import DRIVE_KEY
from lapwise.models.learning import FORECAST_SEASON, with_probability, with_vector
from lapwise.operators.races import with_race
from lapwise.operators.results import filter_completed_starts, is_retirement
from lapwise.sources.workspace import materialize

# Target-encoded features, as name -> (grouping key, event column). Each encodes the group's event rate per start.
_RISK_FEATURES = {
    "engine_risk": ("enginemanufacturer", "events"),
    "team_risk": ("team", "events"),
    "circuit_risk": ("location", "events"),
    "accident_risk": ("driver_id", "accidents"),
    "failure_risk": ("driver_id", "failures"),
}
# Smoothing pseudo-count: small groups shrink towards the global rate, and unseen groups get zero excess risk.
_PRIOR_STARTS = 40


def predict_retirement_risk(
    starters: DataFrame,
    races: DataFrame,
    retirements: DataFrame,
    season: int = FORECAST_SEASON,
) -> DataFrame:
    """Add ``dnf_probability`` to the starters of ``season``, training only on earlier seasons.

    Fits a logistic regression on historical event rates. To avoid target leakage, the rates for each training
    row are computed from the other training seasons only.
    """
    is_train = F.col("season") < season
    starts = materialize(
        with_race(
            filter_completed_starts(starters),
            races.filter(F.col("season") <= season),
            "season",
            "location",
        ).select(
            *DRIVE_KEY,
            *("season", "location", "team", "enginemanufacturer", "gridposition"),
            F.lit(1).alias("trials"),
            is_retirement().cast("int").alias("events"),
        )
    )
    dataset = starts
    for name, (key, event_col) in _RISK_FEATURES.items():
        season_stats = starts.groupBy(key, "season").agg(
            F.count("*").alias("trials"), F.sum("events").alias("events")
        )
        if event_col != "events":
            reported = retirements.select(
                "driver_id", "season", F.col(event_col).alias("events")
            )
            season_stats = season_stats.drop("events").join(
                reported, ["driver_id", "season"], "left"
            )
        dataset = dataset.join(
            _compute_excess_event_rate(season_stats, key, is_train, name),
            [key, "season"],
            "left",
        )
    # A log scale distinguishes grid positions for any field size. It is null for pit lane starts.
    log_grid_position = F.log("gridposition")
    features = [
        *map(F.col, _RISK_FEATURES),
        log_grid_position,
        log_grid_position.isNull(),
    ]
    dataset = with_vector(materialize(dataset), features)
    scored = with_probability(
        dataset.filter(is_train), dataset.filter(~is_train), "dnf_probability"
    )
    return scored.select(
        *DRIVE_KEY, (F.col("events") == 1).alias("retired"), "dnf_probability"
    )


def _compute_excess_event_rate(
    season_stats: DataFrame, key: str, is_train: Column, output_col: str
) -> DataFrame:
    """Return, per key and season, the smoothed event rate over the other training seasons minus the global rate."""
    is_valid = is_train & F.col("events").between(0, F.col("trials"))
    events, trials = (
        F.when(is_valid, F.col(column)).otherwise(0) for column in ("events", "trials")
    )
    global_rate = (
        season_stats.agg(F.try_divide(F.sum(events), F.sum(trials))).first()[0] or 0.0
    )
    key_window = Window.partitionBy(key)
    excess = events - global_rate * trials
    risk = (F.sum(excess).over(key_window) - excess) / (
        F.sum(trials).over(key_window) - trials + _PRIOR_STARTS
    )
    return season_stats.select(key, "season", risk.alias(output_col))
