"""Fit driver ratings that control for car and race effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.results import FINISHED
from lapwise.operators.teammates import build_teammate_pairs
from lapwise.scaling.descent import minimise
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# Both models are fitted on a log scale, so these tolerances are relative errors in the results.
STRENGTH_TOLERANCE = 0.008
PACE_TOLERANCE = 0.0004


def fit_teammate_ratings(
    starters: DataFrame, tolerance: float = STRENGTH_TOLERANCE
) -> DataFrame:
    """Fit Bradley-Terry strengths on races where both teammates finished.

    The odds of beating a teammate are the ratio of the two strengths. A standard normal prior on the log strengths
    keeps the estimate finite for unbeaten drivers. Head-to-head results are aggregated per pair before fitting.
    """
    finishers = starters.filter(
        (F.col("status") == FINISHED) & F.col("resultposition").isNotNull()
    )
    position_a = F.col("a.resultposition")
    position_b = F.col("b.resultposition")
    pair_stats = materialize(
        build_teammate_pairs(finishers, "resultposition")
        .filter(position_a != position_b)
        .groupBy(F.col("a.driver_id").alias("id_a"), F.col("b.driver_id").alias("id_b"))
        .agg(
            F.count("*").alias("duels"),
            F.count_if(position_a < position_b).alias("wins_a"),
        )
    )
    duels, wins_a = F.col("duels"), F.col("wins_a")
    win_prob_a = 1 / (1 + F.exp(F.col("rating_b") - F.col("rating_a")))
    gradient_a = duels * win_prob_a - wins_a
    curvature = duels * win_prob_a * (1 - win_prob_a)
    gradient_terms = F.inline(
        F.array(
            F.struct(
                F.col("id_a").alias("id"),
                gradient_a.alias("slope"),
                curvature.alias("curvature"),
            ),
            F.struct(
                F.col("id_b").alias("id"),
                (-gradient_a).alias("slope"),
                curvature.alias("curvature"),
            ),
        )
    )

    def compute_gradients(ratings: DataFrame) -> DataFrame:
        rated = pair_stats.join(ratings.toDF("id_a", "rating_a"), "id_a").join(
            ratings.toDF("id_b", "rating_b"), "id_b"
        )
        return rated.select(gradient_terms)

    driver_stats = (
        pair_stats.select(F.col("id_a").alias("id"), duels, wins_a.alias("wins"))
        .union(pair_stats.select("id_b", duels, duels - wins_a))
        .groupBy("id")
        .agg(F.sum("duels").alias("duels"), F.sum("wins").alias("wins"))
    )
    return driver_stats.join(
        minimise(driver_stats, compute_gradients, tolerance), "id"
    ).select(
        F.col("id").alias("driver_id"),
        "duels",
        "wins",
        F.exp("value").alias("strength"),
    )


def fit_driver_race_effects(
    pace: DataFrame, tolerance: float = PACE_TOLERANCE
) -> DataFrame:
    """Estimate each driver's ``pace_factor``, modelling pace as the product of a race factor and a driver factor.

    A factor below 1 means faster than the field. The fit uses least squares on log times, with regularisation that
    shrinks drivers with few races towards 1. Given the driver effects, the optimal race effect is a simple mean,
    so only the driver effects are optimised.
    """
    drives = materialize(
        pace.select(
            "race_id",
            F.col("driver_id").alias("id"),
            F.log("median_lap_s").alias("pace"),
        )
    )
    # Precompute the per-driver sums that stay constant across iterations.
    race_stats = drives.groupBy("race_id").agg(
        F.avg("pace").alias("field_pace"), F.count("*").alias("cars")
    )
    driver_stats = materialize(
        join_summary(drives, race_stats, "race_id")
        .groupBy("id")
        .agg(
            F.count("*").alias("races"),
            F.sum(F.col("field_pace") - F.col("pace")).alias("lead"),
            F.sum(1 - 1 / F.col("cars")).alias("curvature"),
        )
    )
    driver_gradient = F.col("lead") + F.col("races") * F.col("value")

    def compute_gradients(effects: DataFrame) -> DataFrame:
        driver_terms = driver_stats.join(effects, "id").select(
            "id", driver_gradient.alias("slope"), "curvature"
        )
        per_race = (
            drives.join(effects, "id")
            .groupBy("race_id")
            .agg((-F.avg("value")).alias("slope"))
        )
        race_terms = join_summary(drives, per_race, "race_id").select(
            "id", "slope", F.lit(0.0).alias("curvature")
        )
        return driver_terms.unionByName(race_terms)

    return driver_stats.join(
        minimise(driver_stats, compute_gradients, tolerance), "id"
    ).select(
        F.col("id").alias("driver_id"), "races", F.exp("value").alias("pace_factor")
    )
