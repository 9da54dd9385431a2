"""Tyre strategy and pit stop analysis: strategy usage, pit loss and optimal stop timing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.lines import DEFAULT_PIT_LOSS_S, predict_driving_time
from lapwise.functions.windows import adjacent_lap_value
from lapwise.keys import DRIVE_KEY, LAP_ORDER, STINT_KEY, drive_window, whole
from lapwise.operators.pace import RANK_TOLERANCE_S
from lapwise.operators.races import with_race
from lapwise.operators.results import FINISHED
from lapwise.operators.stints import MIN_RELIABLE_FIT_LAPS
from lapwise.scaling import quantiles, running
from lapwise.scaling.joins import join_null_safe, join_summary
from lapwise.sources.workspace import materialize

COMMON_STRATEGY_PCT = 2


def get_drive_strategies(stint_laps: DataFrame) -> DataFrame:
    """Return each drive's ``strategy``: the compounds of its stints in order, such as 'A4-A3-A3'."""
    sorted_stints = F.sort_array(F.collect_list(F.struct(*LAP_ORDER, "compound")))
    return (
        stint_laps.filter("new_stint")
        .groupBy(*DRIVE_KEY)
        .agg(F.concat_ws("-", sorted_stints.compound).alias("strategy"))
    )


def aggregate_strategy_results(strategies: DataFrame, starters: DataFrame) -> DataFrame:
    """Aggregate finishers' results by race and strategy. Pit-lane starts are excluded from the mean places gained."""
    places_gained = F.when(
        F.col("gridposition") >= 1, F.col("gridposition") - F.col("resultposition")
    )
    return (
        strategies.join(starters.filter(F.col("status") == FINISHED), DRIVE_KEY)
        .groupBy("race_id", "strategy")
        .agg(
            F.count("*").alias("drivers"),
            F.min("resultposition").alias("best_result"),
            F.avg("resultposition").alias("mean_result"),
            F.avg(places_gained).alias("mean_places_gained"),
        )
    )


def find_common_strategies(
    strategies: DataFrame, races: DataFrame, min_pct: float = COMMON_STRATEGY_PCT
) -> DataFrame:
    """Return the strategies used by at least ``min_pct`` percent of a season's drives.

    The counts are exact: partial aggregation reduces common strategies before the shuffle, and rare ones are evenly
    distributed, so an approximate sketch would save very little.
    """
    strategy_counts = (
        with_race(strategies, races, "season")
        .groupBy("season", "strategy")
        .agg(F.count("*").alias("drives"))
    )
    season_totals = strategy_counts.groupBy("season").agg(
        F.sum("drives").alias("season_drives")
    )
    return join_null_safe(strategy_counts, season_totals, ["season"]).filter(
        F.col("drives") * 100 >= F.col("season_drives") * min_pct
    )


def best_pit_lap(
    stints: DataFrame, min_fit_laps: int = MIN_RELIABLE_FIT_LAPS
) -> DataFrame:
    """For each actual pit stop, find the split of laps between its two stints that minimises the predicted time."""
    window = Window.partitionBy(*DRIVE_KEY).orderBy("stint_no")
    model_cols = ("total_laps", "fit_laps", "base_pace", "deg_rate")
    stops = (
        stints.withColumns(
            {f"next_{name}": F.lead(name).over(window) for name in model_cols}
        )
        .filter(
            F.col("ends_in_pit")
            & (F.col("fit_laps") >= min_fit_laps)
            & (F.col("next_fit_laps") >= min_fit_laps)
        )
        .withColumns(
            {
                "actual_laps": F.col("total_laps"),
                "combined_laps": F.col("total_laps") + F.col("next_total_laps"),
            }
        )
    )
    combined_laps = F.col("combined_laps")
    costs = F.transform(
        F.sequence(F.lit(1), combined_laps - 1),
        lambda laps: predict_driving_time(laps)
        + predict_driving_time(combined_laps - laps, "next_base_pace", "next_deg_rate"),
    )
    thresholds = F.array_repeat(
        F.array_min("costs") + RANK_TOLERANCE_S, F.size("costs")
    )
    is_best = F.zip_with("costs", thresholds, lambda cost, threshold: cost <= threshold)
    actual_cost, best_cost = (
        F.element_at("costs", F.col(name).cast("int"))
        for name in ("actual_laps", "best_laps")
    )
    return (
        stops.withColumn("costs", costs)
        .withColumn("best_laps", F.array_position(is_best, True))
        .select(
            *STINT_KEY,
            "actual_laps",
            "combined_laps",
            "best_laps",
            (actual_cost - best_cost).alias("gain_s"),
        )
    )


def estimate_circuit_pit_loss(
    laps: DataFrame, races: DataFrame, default_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Estimate each circuit's green-flag pit loss: the in-lap plus the out-lap minus two median laps.

    Expects clean laps tagged with yellow phases.
    """
    window = drive_window()
    normal_lap_time = F.when(
        ~F.col("is_pit") & ~F.col("under_fcy"), F.col("lap_time_s")
    )
    median_lap_time = F.percentile("lap_time_s", 0.5).over(whole(window))
    stops = (
        laps.withColumn(
            "loss_s",
            F.col("lap_time_s")
            + adjacent_lap_value(normal_lap_time, window, 1)
            - 2 * median_lap_time,
        )
        .filter(F.col("is_pit") & ~F.col("under_fcy") & F.col("loss_s").isNotNull())
        .select("race_id", "loss_s", "pitstopduration")
    )
    summary = quantiles.aggregate_with_quantiles(
        materialize(with_race(stops, races, "location")),
        ["location"],
        [F.count("*").alias("stops")],
        {
            "median_loss_s": ("loss_s", 0.5),
            "median_duration_s": ("pitstopduration", 0.5),
        },
    )
    return summary.withColumn("over_default_s", F.col("median_loss_s") - default_s)


def rank_pit_crews(laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Rank each season's pit crews by how their stops compare with the median stop of the same race."""
    stops = materialize(
        laps.filter("is_pit").select(*DRIVE_KEY, "season", "pitstopduration")
    )
    race_medians = quantiles.aggregate_with_quantiles(
        stops.select("race_id", "pitstopduration"),
        ["race_id"],
        [F.count("*").alias("race_stops")],
        {"race_median_s": ("pitstopduration", 0.5)},
    )
    team_stops = stops.join(starters.filter(F.col("team").isNotNull()), DRIVE_KEY)
    excess_times = join_summary(team_stops, race_medians, "race_id").select(
        "season",
        "team",
        (F.col("pitstopduration") - F.col("race_median_s")).alias("excess_s"),
    )
    crew_stats = quantiles.aggregate_with_quantiles(
        materialize(excess_times),
        ["season", "team"],
        [F.count("*").alias("stops"), F.min("excess_s").alias("best_excess_s")],
        {"median_excess_s": ("excess_s", 0.5)},
    )
    ranked = running.rank_with_tolerance(
        crew_stats, ["season"], "team", "median_excess_s", "team_rank", RANK_TOLERANCE_S
    )
    return ranked.select(
        "season", "team", "stops", "median_excess_s", "best_excess_s", "team_rank"
    )
