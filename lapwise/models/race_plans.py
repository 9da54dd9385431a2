"""Recommend the fastest tyre strategy for a race from compound performance at its circuit in earlier seasons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.functions.tyres import DRY_COMPOUNDS, parse_available_compounds
from lapwise.keys import DRIVE_KEY
from lapwise.operators.races import select_race_details, with_race
from lapwise.operators.stints import fit_stints, filter_reliable_fits
from lapwise.scaling import quantiles
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize


def tyre_models(indexed_laps: DataFrame, races: DataFrame) -> DataFrame:
    """Model each race's available dry compounds that have reliable stints at its circuit in earlier seasons.

    ``pace`` is the median starting pace of those stints relative to their drive's median lap, which controls for car
    performance. ``wear`` is the median time lost per lap, and ``life`` is the longest stint in laps.
    """
    lap_time = F.col("lap_time_s")
    centred_laps = indexed_laps.withColumn(
        "lap_time_s",
        lap_time - F.percentile(lap_time, 0.5).over(Window.partitionBy(*DRIVE_KEY)),
    )
    dry_stints = filter_reliable_fits(fit_stints(centred_laps)).filter(
        F.col("compound").isin(*DRY_COMPOUNDS)
    )
    history = materialize(
        with_race(dry_stints, races, "season", "location").select(
            "location",
            F.col("season").alias("driven_in"),
            "compound",
            "base_pace",
            "deg_rate",
            "total_laps",
        )
    )
    # Limit join fan-out: each stint is repeated per later season at its circuit, rather than per race.
    history_by_season = join_summary(
        history, races.select("location", "season").distinct(), "location"
    )
    models = quantiles.aggregate_with_quantiles(
        history_by_season.filter(F.col("driven_in") < F.col("season")),
        ["location", "season", "compound"],
        [F.max("total_laps").alias("life")],
        {"pace": ("base_pace", 0.5), "wear": ("deg_rate", 0.5)},
    )
    available_compound = F.explode(F.array_distinct(parse_available_compounds())).alias(
        "compound"
    )
    race_compounds = select_race_details(
        races, "location", "season", "nolapsplanned", available_compound
    )
    return join_summary(
        race_compounds, models, ["location", "season", "compound"]
    ).select("race_id", "nolapsplanned", "compound", "pace", "wear", "life")


def find_fastest_plans(
    models: DataFrame, pit_loss_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Find the stint plan that minimizes ``cost_s`` for each race in :func:`tyre_models` with a planned distance."""

    @F.arrow_udf(
        "struct<cost_s: double, compounds: array<string>, stint_laps: array<long>>"
    )
    def solve_plans(distances: pa.Array, models_per_race: pa.Array) -> pa.Array:
        races = zip(distances.to_pylist(), models_per_race.to_pylist())
        return pa.array(
            [
                _solve_fastest_plan(distance, compound_models, pit_loss_s)
                for distance, compound_models in races
            ]
        )

    compound_models = F.sort_array(
        F.collect_list(F.struct("compound", "pace", "wear", "life"))
    ).alias("offer")
    races = (
        models.filter(F.col("nolapsplanned") > 0)
        .groupBy("race_id", "nolapsplanned")
        .agg(compound_models)
    )
    return races.withColumn("plan", solve_plans("nolapsplanned", "offer")).select(
        "race_id", "nolapsplanned", "plan.*"
    )


def explode_plan_stints(plans: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_fastest_plans` into one row per stint."""
    stints = plans.select(
        "race_id",
        F.posexplode(F.arrays_zip("compounds", "stint_laps")).alias("index", "stint"),
    )
    return stints.select(
        "race_id",
        (F.col("index") + 1).cast("long").alias("stint_no"),
        F.col("stint.compounds").alias("compound"),
        F.col("stint.stint_laps").alias("total_laps"),
    )


def _solve_fastest_plan(
    distance: int, compound_models: list[dict], pit_loss_s: float
) -> dict:
    """Solve for the fastest plan as an unbounded knapsack over stint lengths, since stint order does not matter."""
    pace, wear, life = (
        np.array([[model[name]] for model in compound_models])
        for name in ("pace", "wear", "life")
    )
    lengths = np.arange(1, min(life.max(), distance) + 1)
    cost_by_compound = np.where(
        lengths <= life, lengths * pace + wear * lengths * (lengths - 1) / 2, np.inf
    )
    cost_with_stop = cost_by_compound.min(axis=0) + pit_loss_s
    min_cost = np.zeros(distance + 1)
    last_stint_length = np.zeros(distance + 1, np.int64)
    for laps_covered in range(1, distance + 1):
        candidate_costs = (
            min_cost[laps_covered - lengths[:laps_covered]]
            + cost_with_stop[:laps_covered]
        )
        min_cost[laps_covered], last_stint_length[laps_covered] = (
            candidate_costs.min(),
            candidate_costs.argmin() + 1,
        )
    stint_laps, remaining_laps = [], distance
    while remaining_laps:
        stint_laps.append(int(last_stint_length[remaining_laps]))
        remaining_laps -= stint_laps[-1]
    compounds = [
        compound_models[cost_by_compound[:, length - 1].argmin()]["compound"]
        for length in stint_laps
    ]
    return {
        "cost_s": min_cost[distance] - pit_loss_s,
        "compounds": compounds,
        "stint_laps": stint_laps,
    }
