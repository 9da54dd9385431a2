"""Impute missing tyre compounds by classifying stints on their performance."""

from typing import NamedTuple

from pyspark.ml.feature import Interaction
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import clamp
from lapwise.functions.tyres import (
    DRY_COMPOUNDS,
    UNKNOWN_COMPOUND,
    WET_COMPOUNDS,
    parse_available_compounds,
)
from lapwise.keys import DRIVE_KEY, STINT_KEY
from lapwise.models.learning import (
    FORECAST_SEASON,
    one_hot,
    with_probability,
    with_vector,
)
from lapwise.models.stint_types import MAX_WEAR_RATE
from lapwise.operators.races import with_race
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

LABELS = [*DRY_COMPOUNDS, *WET_COMPOUNDS]

# A compound's role among those available for its race.
_ROLES = ["hardest", "middle", "softest", *WET_COMPOUNDS]


class FeatureBounds(NamedTuple):
    """Clipping bounds for stint features, to limit the influence of outliers caused by rain or damage.

    Out-of-range values are clamped to the bound, and the stint is kept.
    """

    # Degradation in seconds per lap, for comparisons within a drive.
    dry_wear: tuple[float, float] = (-0.03, 0.25)
    # Maximum pace gap to the rest of the drive (in seconds) and to the race (as a fraction).
    gap_s: float = 1.5
    gap_share: float = 0.15


def predict_missing_compounds(
    stints: DataFrame,
    races: DataFrame,
    season: int = FORECAST_SEASON,
    bounds: FeatureBounds = FeatureBounds(),
) -> DataFrame:
    """Predict the compound of every unlabelled stint and, for validation, of the labelled stints in ``season``.

    Softer tyres are faster, wear more and are changed sooner, but only relative to the other tyres in the same
    race. A logistic regression trained on earlier seasons therefore scores each available compound using its role
    and the stint's performance relative to its drive and race. Compounds recorded in that race are never used as
    features.
    """
    is_labelled = F.col("compound").isin(LABELS)
    needs_prediction = (F.col("compound") == UNKNOWN_COMPOUND) | (
        is_labelled & (F.col("season") == season)
    )
    candidates = _build_candidates(_build_stint_features(stints, races, bounds))
    training = candidates.filter(is_labelled & (F.col("season") < season)).withColumns(
        {
            "trials": F.lit(1),
            "events": (F.col("candidate") == F.col("compound")).cast("int"),
        }
    )
    top_prediction = F.max(
        F.when(F.col("chance").isNotNull(), F.struct("chance", "candidate"))
    )
    return (
        with_probability(training, candidates.filter(needs_prediction), "chance")
        .groupBy(*STINT_KEY, "compound")
        .agg(top_prediction.candidate.alias("guessed_compound"))
    )


def _build_stint_features(
    stints: DataFrame, races: DataFrame, bounds: FeatureBounds
) -> DataFrame:
    def subtract_drive_mean(value: Column) -> Column:
        return value - F.avg(value).over(Window.partitionBy(*DRIVE_KEY))

    log_length = F.log("total_laps")
    mean_lap_time = F.col("base_pace") + F.col("deg_rate") * (F.col("fit_laps") + 1) / 2
    drive_features = {
        "drive_wear": subtract_drive_mean(clamp("deg_rate", *bounds.dry_wear)),
        "drive_length": subtract_drive_mean(log_length),
        "drive_pace": clamp(
            subtract_drive_mean(mean_lap_time), -bounds.gap_s, bounds.gap_s
        ),
        "drive_fresh_pace": clamp(
            subtract_drive_mean(F.col("base_pace")), -bounds.gap_s, bounds.gap_s
        ),
        "drive_fuel": subtract_drive_mean(F.col("start_lap") + F.col("total_laps") / 2),
        "is_first": F.col("stint_no") == 1,
        "is_last": F.col("is_last"),
    }
    base_features = {
        "wear": clamp("deg_rate", -MAX_WEAR_RATE, MAX_WEAR_RATE),
        "length": log_length,
        "pace": mean_lap_time,
    }
    stint_features = materialize(
        stints.withColumns(drive_features | base_features).select(
            *STINT_KEY, "compound", *drive_features, *base_features
        )
    )
    race_medians = stint_features.groupBy("race_id").agg(
        *(
            F.percentile_approx(name, 0.5).alias(f"race_{name}")
            for name in base_features
        )
    )

    wear = F.col("wear")
    race_wear = F.col("race_wear")
    relative_wear = clamp(
        (wear - race_wear) / (F.greatest(race_wear, F.lit(0.0)) + 0.05), -1, 1
    )
    race_features = [
        relative_wear,
        relative_wear * relative_wear,
        F.col("length") - F.col("race_length"),
        clamp(
            F.try_divide("pace", "race_pace") - 1, -bounds.gap_share, bounds.gap_share
        ),
    ]
    enriched_stints = join_summary(
        stint_features,
        with_race(race_medians, races, "season", "availablecompounds"),
        "race_id",
    )
    features = [
        F.lit(1),
        wear,
        F.abs(wear),
        *map(F.col, drive_features),
        *race_features,
    ]
    return with_vector(enriched_stints.repartition(*DRIVE_KEY), features, "shape")


def _build_candidates(stint_features: DataFrame) -> DataFrame:
    """Return one row per stint and available compound, falling back to all compounds if no valid ones are listed."""
    available = F.array_intersect(F.lit(LABELS), parse_available_compounds())
    candidate = F.col("candidate")
    role = (
        F.when(candidate.isin(*WET_COMPOUNDS), candidate)
        .when(candidate == F.array_min("dry_offer"), "hardest")
        .when(candidate == F.array_max("dry_offer"), "softest")
        .otherwise("middle")
    )
    candidates = (
        stint_features.withColumn(
            "offer",
            F.when(F.array_size(available) > 0, available).otherwise(F.lit(LABELS)),
        )
        .withColumn("dry_offer", F.array_except("offer", F.lit(list(WET_COMPOUNDS))))
        .withColumn("candidate", F.explode("offer"))
        .withColumn("role", role)
    )
    role_interaction = Interaction(
        inputCols=["role_flags", "shape"], outputCol="features"
    )
    return role_interaction.transform(
        with_vector(candidates, one_hot("role", _ROLES), "role_flags")
    )
