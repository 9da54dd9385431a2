"""Compare fitted stints using degradation confidence intervals, nearest neighbours and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.errors import ConvergenceError
from lapwise.functions.numbers import clamp
from lapwise.keys import STINT_KEY
from lapwise.operators.races import with_race
from lapwise.scaling.bootstrap import bootstrap_means
from lapwise.scaling.neighbours import find_earlier_neighbours
from lapwise.sources.workspace import materialize

SEED = 42
BOOTSTRAP_REPLICATES = 2_000
NUM_MATCHES = 3
NUM_CLUSTERS = 6
MAX_KMEANS_ITERATIONS = 1_000

# Feature scaling: one unit of distance is 5 laps of stint length, 1 s of pace or 0.02 s/lap of degradation.
_LAPS_PER_UNIT, _UNITS_PER_WEAR = 5, 50
# Rates beyond this, in seconds per lap, indicate weather or damage rather than tyre degradation.
MAX_WEAR_RATE = 0.5


def bootstrap_degradation_intervals(
    stints: DataFrame,
    confidence: float = 0.95,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each compound's mean degradation rate.

    Stints in the same race share track and weather conditions, so whole races are resampled (a cluster bootstrap).
    """
    race_totals = materialize(
        stints.groupBy("compound", "race_id").agg(
            F.sum("deg_rate").alias("total"), F.count("*").alias("size")
        )
    )
    observed = race_totals.groupBy("compound").agg(
        F.count("*").alias("races"),
        F.sum("size").alias("stints"),
        (F.sum("total") / F.sum("size")).alias("mean_deg_rate"),
    )
    bounds = F.percentile("mean", [(1 - confidence) / 2, (1 + confidence) / 2])
    intervals = (
        bootstrap_means(race_totals, ["compound"], "race_id", replicates, seed)
        .groupBy("compound")
        .agg(bounds[0].alias("low_deg_rate"), bounds[1].alias("high_deg_rate"))
    )
    return observed.join(intervals, "compound")


def find_similar_stints(
    stints: DataFrame, races: DataFrame, num_matches: int = NUM_MATCHES
) -> DataFrame:
    """Find each stint's nearest neighbours from earlier seasons with the same circuit and compound."""
    enriched = with_race(
        stints, races.dropna(subset=["season", "location"]), "season", "location"
    )
    features = [
        F.col("total_laps") / _LAPS_PER_UNIT,
        F.col("base_pace"),
        F.col("deg_rate") * _UNITS_PER_WEAR,
    ]
    return find_earlier_neighbours(
        enriched, ["location", "compound"], STINT_KEY, "season", features, num_matches
    ).select(
        "key.*",
        F.col("match_no").cast("long"),
        *(F.col("match")[name].alias(f"match_{name}") for name in STINT_KEY),
        "distance",
    )


def cluster_stints(
    stints: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
    max_steps: int = MAX_KMEANS_ITERATIONS,
) -> DataFrame:
    """Cluster stints with k-means on their standardised length and degradation rate.

    Raises :class:`ConvergenceError` unless k-means converges in fewer than ``max_steps`` iterations.
    """
    feature_cols = ["length_z", "wear_z"]
    raw = materialize(
        stints.select(
            *STINT_KEY,
            F.col("total_laps").cast("double").alias("length_z"),
            clamp("deg_rate", -MAX_WEAR_RATE, MAX_WEAR_RATE).alias("wear_z"),
        )
    )
    count, *stats = raw.agg(
        F.count("*"),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols),
    ).first()
    if count == 0:
        return raw.withColumn("cluster_no", F.lit(0).cast("long"))
    standardised = raw.withColumns(
        {
            name: (F.col(name) - mean) / std if std else F.lit(0.0)
            for name, (mean, std) in zip(feature_cols, stats)
        }
    )
    dataset = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        standardised
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=max_steps, tol=0.005).fit(dataset)
    if model.summary.numIter >= max_steps:
        raise ConvergenceError(f"the clusters have not converged in {max_steps} steps")
    return model.transform(dataset).select(
        *STINT_KEY, *feature_cols, F.col("prediction").cast("long").alias("cluster_no")
    )
