"""Historical race results: grid slot outcomes, engine reliability, driver form and lap records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import percent_over, positive_or_null
from lapwise.keys import DRIVE_KEY, LAP_ORDER
from lapwise.operators.races import with_race
from lapwise.operators.yellows import green_lap_time, mark_green_laps
from lapwise.scaling import quantiles, running
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# A starter's final status. The status is null until the race is over.
FINISHED, RETIRED, DISQUALIFIED = "F", "DNF", "DQ"

FORM_RACES = 5


def is_retirement() -> Column:
    """Return whether a starter did not finish."""
    return F.col("status") == RETIRED


def filter_completed_starts(starters: DataFrame) -> DataFrame:
    """Return the starters that have a final status."""
    return starters.filter(F.col("status").isNotNull())


def aggregate_grid_slot_outcomes(starters: DataFrame, laps: DataFrame) -> DataFrame:
    """Aggregate wins, retirements, mean result and median first-lap time loss per grid slot.

    Expects clean laps tagged with yellow phases. The time loss excludes first laps with a pit stop or yellow phase.
    """
    normal_lap_time = F.when(
        ~F.col("is_pit") & ~F.col("under_fcy"), F.col("lap_time_s")
    )
    first_lap_time = F.min_by(
        normal_lap_time, F.when(F.col("lap") == 1, F.col("position"))
    )
    start_losses = (
        mark_green_laps(laps)
        .groupBy(*DRIVE_KEY)
        .agg((first_lap_time - F.median(green_lap_time())).alias("start_loss_s"))
    )
    starts = (
        filter_completed_starts(starters)
        .filter(F.col("gridposition") >= 1)
        .join(start_losses, DRIVE_KEY, "left")
    )
    return quantiles.aggregate_with_quantiles(
        materialize(
            starts.select("gridposition", "resultposition", "status", "start_loss_s")
        ),
        ["gridposition"],
        [
            F.count("*").alias("starts"),
            F.count_if(F.col("resultposition") == 1).alias("wins"),
            F.count_if(is_retirement()).alias("dnfs"),
            F.avg("resultposition").alias("mean_result"),
        ],
        {"median_start_loss_s": ("start_loss_s", 0.5)},
    )


def compute_engine_reliability(starters: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the retirement rate and distance raced per retirement, by season and engine manufacturer."""
    distance = F.when(
        F.col("completedlaps") >= 0,
        F.col("completedlaps") * positive_or_null("tracklength") / 1000,
    )
    dnfs = F.count_if(is_retirement())
    return (
        with_race(filter_completed_starts(starters), races, "season", "tracklength")
        .groupBy("season", "enginemanufacturer")
        .agg(
            F.count("*").alias("starts"),
            dnfs.alias("dnfs"),
            (dnfs / F.count("*")).alias("dnf_rate"),
            F.coalesce(F.sum(distance), F.lit(0.0)).alias("distance_km"),
            F.try_divide(
                F.sum(distance), F.count_if(is_retirement() & distance.isNotNull())
            ).alias("km_per_dnf"),
        )
    )


def driver_form(
    pace: DataFrame, races: DataFrame, form_races: int = FORM_RACES, block: int = 4096
) -> DataFrame:
    """Return each drive's pace deficit with the driver's rolling and cumulative means over earlier races.

    Undated races are excluded. To avoid skew, the rolling mean is partitioned into blocks of races, each padded with
    the last rows of the previous block. Even a placeholder driver entered in every race cannot overload one task.
    """
    medians = materialize(pace.select(*DRIVE_KEY, "median_lap_s"))
    best_medians = medians.groupBy("race_id").agg(F.min("median_lap_s").alias("best_s"))
    dated_pace = join_summary(
        medians, with_race(best_medians, races.dropna(subset="date"), "date"), "race_id"
    )
    career_totals = running.add_window_aggregates(
        dated_pace.select(
            *DRIVE_KEY,
            "date",
            percent_over("median_lap_s", "best_s").alias("behind_pct"),
        ),
        group=["driver_id"],
        order=["date", "race_id"],
        before={
            "races_before": running.count(),
            "deficit_before": running.total("behind_pct"),
        },
    )
    current_block, last_block = (
        F.floor((F.col("races_before") + offset) / block) for offset in (0, form_races)
    )
    rolling_window = (
        Window.partitionBy("driver_id", "block")
        .orderBy("races_before")
        .rowsBetween(-form_races, -1)
    )
    return (
        career_totals.withColumn(
            "block", F.explode(F.sequence(current_block, last_block))
        )
        .withColumn("form_pct", F.avg("behind_pct").over(rolling_window))
        .filter(F.col("block") == current_block)
        .select(
            "driver_id",
            "race_id",
            (F.col("races_before") + 1).alias("career_race_no"),
            "behind_pct",
            "form_pct",
            F.try_divide("deficit_before", "races_before").alias("career_pct"),
        )
    )


def best_laps(laps: DataFrame, per: Sequence[str] = DRIVE_KEY) -> DataFrame:
    """Return the fastest lap per group, the earliest on a tie. Each task shuffles only its top row per group."""
    lap_rank = F.row_number().over(
        Window.partitionBy(*per).orderBy("lap_time_s", *LAP_ORDER)
    )
    return (
        laps.withColumn("place", lap_rank)
        .filter(F.col("place") == 1)
        .select(*DRIVE_KEY, *LAP_ORDER, "lap_time_s")
    )


def find_circuit_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Return each race's fastest lap if it set a new circuit record. Undated races are excluded.

    Expects clean laps, or just the :func:`best_laps` of each drive.
    """
    circuit_key = ["location"]
    order_cols = ["date", "race_id"]
    dated_races = races.dropna(subset=["location", "date"])
    fastest_laps = running.add_window_aggregates(
        materialize(
            with_race(best_laps(laps, ["race_id"]), dated_races, "location", "date")
        ),
        circuit_key,
        order_cols,
        before={"record_s": running.lowest("lap_time_s")},
    )
    records = fastest_laps.filter(
        F.col("record_s").isNull() | (F.col("lap_time_s") < F.col("record_s"))
    )
    return running.add_row_number(records, circuit_key, order_cols, "record_no").select(
        *("location", "record_no", "race_id", "date", "driver_id", "lap", "lap_time_s"),
        (F.col("record_s") - F.col("lap_time_s")).alias("improvement_s"),
    )
