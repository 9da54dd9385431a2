"""Pace analysis on clean laps: rankings, lap traces and box-plot statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import percent_over, positive_or_null, row_no
from lapwise.keys import DRIVE_KEY, LAP_KEY, cumulative_window
from lapwise.operators.laps import OPENING_LAPS, skip_opening_laps
from lapwise.operators.races import with_race
from lapwise.operators.yellows import green_lap_time, laps_under_fcy, mark_green_laps
from lapwise.scaling import quantiles, running
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

TOP_DRIVERS = 4
WHISKER_IQR_MULTIPLIER = 1.5

# Differences this small come from floating-point summation order, not from the measured times.
_TIME_TOLERANCE_S = 1e-9
RANK_TOLERANCE_S = 1e-6

_NUM_SALT_BUCKETS = 1024


def driver_totals(laps: DataFrame) -> DataFrame:
    """Aggregate all clean laps into one row per drive: lap range, counts, and total, mean and best time."""
    label_columns = ["driver_code"] if "driver_code" in laps.columns else []
    return laps.groupBy(*DRIVE_KEY, *label_columns).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.count_if("is_pit").alias("pit_laps"),
        F.sum("lap_time_s").alias("total_s"),
        F.avg("lap_time_s").alias("mean_lap_s"),
        F.min("lap_time_s").alias("best_lap_s"),
    )


def join_starter_pace(starters: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join :func:`driver_totals` to every starter's grid position and result."""
    return (
        starters.join(totals, DRIVE_KEY, "left")
        .fillna(0, ["laps", "pit_laps"])
        .select(
            *DRIVE_KEY,
            *("team", "gridposition", "resultposition", "status"),
            *("laps", "pit_laps", "total_s", "mean_lap_s", "best_lap_s"),
        )
    )


def fastest_drivers(totals: DataFrame, top: int = TOP_DRIVERS) -> DataFrame:
    """Return the ``top`` drives with the lowest mean lap time in each race, from :func:`driver_totals`.

    There is no minimum distance, so an early retirement can rank first. Ties are broken by driver code, then id.

    Two window group limits, which Spark applies before shuffling, prevent skew from races with very many drivers.
    Among identical means, only the first ``top`` can qualify. With means bucketed into bands wider than the tie
    tolerance, the qualifying drives fall within a race's lowest ``top + 1`` bands.
    """
    race_window = Window.partitionBy("race_id")
    tie_breakers = [F.col("driver_code").asc_nulls_last(), F.col("driver_id")]
    equal_mean_window = Window.partitionBy("race_id", "salt", "mean_lap_s").orderBy(
        *tie_breakers
    )
    # Don't shuffle on the mean: its last bit may differ on a task retry, sending the row to another partition.
    candidates = (
        totals.withColumn(
            "salt", F.pmod(F.xxhash64("driver_id"), F.lit(_NUM_SALT_BUCKETS))
        )
        .repartition("race_id", "salt")
        .withColumn("copy_no", F.row_number().over(equal_mean_window))
        .filter(F.col("copy_no") <= top)
        .withColumn("band", F.rint(F.col("mean_lap_s") / (2 * _TIME_TOLERANCE_S)))
        .withColumn("band_rank", F.dense_rank().over(race_window.orderBy("band")))
        .filter(F.col("band_rank") <= top + 1)
    )
    by_mean = race_window.orderBy("mean_lap_s", "driver_id")
    by_pace = race_window.orderBy("tie_no", *tie_breakers)
    return (
        candidates.withColumn(
            "slower",
            F.col("mean_lap_s") - F.lag("mean_lap_s").over(by_mean) > _TIME_TOLERANCE_S,
        )
        .withColumn("tie_no", F.count_if("slower").over(cumulative_window(by_mean)))
        .withColumn("pace_rank", row_no(by_pace))
        .filter(F.col("pace_rank") <= top)
        .select(
            "race_id", "pace_rank", "driver_id", "driver_code", "laps", "mean_lap_s"
        )
    )


def fastest_driver_laps(laps: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the lap traces of the :func:`fastest_drivers`, for races with at least two to compare."""
    comparable_drives = (
        ranking.withColumn("ranked", F.count("*").over(Window.partitionBy("race_id")))
        .filter(F.col("ranked") >= 2)
        .select(*DRIVE_KEY, "pace_rank")
    )
    return laps.join(comparable_drives, DRIVE_KEY).select(
        *LAP_KEY, "driver_id", "driver_code", "pace_rank", "lap_time_s"
    )


def select_fastest_driver_laps(laps: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the laps of each race's top-ranked driver in :func:`fastest_drivers`."""
    return laps.join(ranking.filter(F.col("pace_rank") == 1), DRIVE_KEY, "left_semi")


def build_lap_trace(laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Return the given laps' times, annotated with pit stops and full-course yellow phases."""
    return laps_under_fcy(laps, phases).select(
        *LAP_KEY, "driver_id", "driver_code", "lap_time_s", "is_pit", "fcy_types"
    )


def mark_outliers(laps: DataFrame, opening_laps: int = OPENING_LAPS) -> DataFrame:
    """Drop the opening laps, add each drive's quartiles, and set ``side`` on laps outside the whiskers."""
    quartiles = F.percentile("lap_time_s", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*DRIVE_KEY)
    )
    time = F.col("lap_time_s")
    q1 = F.col("q1_s")
    q3 = F.col("q3_s")
    margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    side = F.when(time < q1 - margin - _TIME_TOLERANCE_S, "fast").when(
        time > q3 + margin + _TIME_TOLERANCE_S, "slow"
    )
    return (
        skip_opening_laps(laps, opening_laps)
        .withColumn("quartiles", quartiles)
        .withColumns(
            {
                name: F.col("quartiles")[i]
                for i, name in enumerate(["q1_s", "median_s", "q3_s"])
            }
        )
        .withColumn("side", side)
        .drop("quartiles")
    )


def lap_time_distribution(marked_laps: DataFrame) -> DataFrame:
    """Compute each drive's box plot from :func:`mark_outliers`. Whiskers end at observed laps, never inside the box."""
    inlier_time = F.when(F.col("side").isNull(), F.col("lap_time_s"))
    q1, median, q3 = (F.max(name) for name in ("q1_s", "median_s", "q3_s"))
    return marked_laps.groupBy(*DRIVE_KEY, "driver_code").agg(
        F.count("*").alias("laps"),
        F.least(F.min(inlier_time), q1).alias("whisker_low_s"),
        q1.alias("q1_s"),
        median.alias("median_s"),
        q3.alias("q3_s"),
        F.greatest(F.max(inlier_time), q3).alias("whisker_high_s"),
        F.count("side").alias("outliers"),
    )


def lap_time_outliers(marked_laps: DataFrame) -> DataFrame:
    """Return the laps that :func:`mark_outliers` flagged as outliers."""
    return marked_laps.filter(F.col("side").isNotNull()).select(
        *LAP_KEY, "driver_id", "lap_time_s", "is_pit", "side"
    )


def racing_pace(green_laps: DataFrame) -> DataFrame:
    """Compute the count, median and standard deviation of each drive's green-flag lap times."""
    return green_laps.groupBy(*DRIVE_KEY).agg(
        F.count("*").alias("green_laps"),
        F.median("lap_time_s").alias("median_lap_s"),
        F.stddev_samp("lap_time_s").alias("sd_lap_s"),
    )


def rank_racing_pace(pace: DataFrame) -> DataFrame:
    """Rank all drivers in each race by :func:`racing_pace`. Equal medians share a rank."""
    pace = materialize(pace)
    ranked = running.rank_with_tolerance(
        pace, ["race_id"], "driver_id", "median_lap_s", "pace_rank", RANK_TOLERANCE_S
    )
    return ranked.select(
        *pace.columns,
        percent_over("median_lap_s", "best").alias("behind_pct"),
        "pace_rank",
    )


def compute_fcy_slowdown(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the slowdown of FCY-tagged laps relative to each driver's racing pace, by circuit and FCY type."""
    ratio = F.when(~F.col("is_pit"), F.try_divide("lap_time_s", "usual_s"))
    ratios = (
        mark_green_laps(laps)
        .withColumn(
            "usual_s",
            F.percentile(green_lap_time(), 0.5).over(Window.partitionBy(*DRIVE_KEY)),
        )
        .filter((F.col("fcy_types") != "") & F.col("usual_s").isNotNull())
        .select("race_id", "fcy_types", "is_pit", ratio.alias("ratio"))
    )
    return quantiles.aggregate_with_quantiles(
        materialize(with_race(ratios, races, "location")),
        ["location", "fcy_types"],
        [
            F.count_distinct("race_id").alias("races"),
            F.count("*").alias("laps"),
            F.count_if("is_pit").alias("pit_laps"),
        ],
        {"median_ratio": ("ratio", 0.5)},
    )


def get_best_qualifying_laps(qualifyings: DataFrame) -> DataFrame:
    """Return each driver's best valid qualifying time. Duplicate entries resolve to the best position."""
    best_time = F.least(
        *(
            positive_or_null(session)
            for session in ("q1laptime", "q2laptime", "q3laptime")
        )
    )
    return (
        qualifyings.withColumn("best_quali_s", best_time)
        .dropna(subset=["driver_id", "best_quali_s"])
        .groupBy(*DRIVE_KEY)
        .agg(
            F.min("position").alias("quali_position"),
            F.min_by("best_quali_s", "position").alias("best_quali_s"),
        )
    )


def compare_qualifying_to_race(qualifyings: DataFrame, pace: DataFrame) -> DataFrame:
    """Compare each best qualifying lap with the race's fastest qualifier and the driver's :func:`racing_pace`."""
    best_laps = get_best_qualifying_laps(qualifyings)
    fastest_per_race = best_laps.groupBy("race_id").agg(
        F.min("best_quali_s").alias("fastest_s")
    )
    return join_summary(
        best_laps.join(pace, DRIVE_KEY, "left"), fastest_per_race, "race_id"
    ).select(
        *DRIVE_KEY,
        "quali_position",
        "best_quali_s",
        (F.col("best_quali_s") - F.col("fastest_s")).alias("behind_best_s"),
        F.col("median_lap_s").alias("race_pace_s"),
        (F.col("median_lap_s") - F.col("best_quali_s")).alias("race_offset_s"),
    )
