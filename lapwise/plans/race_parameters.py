"""Export race simulator parameters for each race: track details, yellow periods and per-driver stint models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.functions.lines import (
    DEFAULT_PIT_LOSS_S,
    effective_pit_loss,
    predict_driving_time,
)
from lapwise.functions.numbers import finite_or_null
from lapwise.keys import DRIVE_KEY
from lapwise.operators.audits import reconcile_retirements
from lapwise.operators.pace import get_best_qualifying_laps
from lapwise.operators.races import select_race_details
from lapwise.operators.stints import fit_stints
from lapwise.operators.yellows import merge_neutralised_periods
from lapwise.scaling.joins import join_summary
from lapwise.scaling.sizing import sized_shuffles
from lapwise.sources import files, race_json
from lapwise.sources.workspace import materialize

EXPORT_FOLDER = "race_parameters"
INPUT_TABLES = (
    "laps",
    "races",
    "drivers",
    "starterfields",
    "qualifyings",
    "fcyphases",
    "retirements",
)


def export_parameters(
    spark: SparkSession,
    source: str,
    output: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
    races: DataFrame | None = None,
) -> DataFrame:
    """Write one JSON document per race with clean laps to ``race_parameters``, then read back all stored documents.

    Each document contains the race's location, distance and merged yellow periods. Each driver entry contains the
    team, grid position, best qualifying lap, season accident and failure rates, and stint models. Missing and
    non-finite values are written as null; arrays are never null. See :mod:`~lapwise.sources.race_json` for the schema.

    Only the documents for ``races`` are overwritten (by default, all races with at least one stored lap). A
    previously exported race that no longer has clean laps is rewritten with an empty driver list.
    """
    data = TimingData(spark, source)
    folder = files.join(output, EXPORT_FOLDER)
    data.require(*INPUT_TABLES)
    scoped_data = data if races is None else data.only_races(races)
    with sized_shuffles(data["laps"]):
        drivers = materialize(_build_driver_parameters(scoped_data, default_pit_loss_s))
    race_ids = drivers.select("race_id")
    if files.exists(spark, folder):
        scope = (data["laps"] if races is None else races).select("race_id").distinct()
        race_ids = race_ids.union(
            materialize(
                scope.join(race_json.read_races(spark, folder), "race_id", "left_semi")
            )
        )
    with sized_shuffles(drivers):
        race_json.write_documents(
            _build_race_parameters(data, race_ids.distinct()), drivers, folder
        )
    return replay_documents(spark, folder)


def replay_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported documents into one row per drive, with its parameters and model-predicted race time."""

    def add_stint_time(acc: Column, stint: Column) -> Column:
        return (
            acc
            + predict_driving_time(stint.total_laps, stint.base_pace, stint.deg_rate)
            + effective_pit_loss(stint.pit_loss)
        )

    return race_json.read_drivers(spark, folder).select(
        *(*DRIVE_KEY, "location", "nolapsplanned", "tracklength"),
        F.size("periods").cast("long").alias("periods"),
        *("team", "gridposition", "best_quali_s", "accident_rate", "failure_rate"),
        F.col("stints.compound").alias("compounds"),
        F.aggregate("stints", F.lit(0.0), add_stint_time).alias("pred_total_s"),
    )


def _build_race_parameters(data: TimingData, races: DataFrame) -> DataFrame:
    period = F.struct("start_s", "end_s", "types")
    periods = (
        merge_neutralised_periods(data["fcyphases"])
        .groupBy("race_id")
        .agg(F.collect_list(period).alias("periods"))
    )
    tracks = select_race_details(
        data["races"], "location", "nolapsplanned", "tracklength"
    )
    return (
        races.join(tracks, "race_id", "left")
        .join(periods, "race_id", "left")
        .withColumn("tracklength", finite_or_null("tracklength"))
        .withColumn("periods", F.coalesce(F.sort_array("periods"), F.array()))
    )


def _build_driver_parameters(data: TimingData, default_pit_loss_s: float) -> DataFrame:
    """Build one parameter row per drive. The stint aggregation and drive-key joins reuse the stint fit's shuffle."""
    numeric_cols = (
        finite_or_null(name).alias(name)
        for name in ("base_pace", "deg_rate", "pit_loss")
    )
    numbered_stint = F.struct(
        "stint_no", F.struct("compound", "total_laps", *numeric_cols).alias("model")
    )
    drives = (
        fit_stints(data.indexed_laps, default_pit_loss_s)
        .groupBy(*DRIVE_KEY)
        .agg(F.sort_array(F.collect_list(numbered_stint)).model.alias("stints"))
        .join(
            data["starterfields"].select(*DRIVE_KEY, "team", "gridposition"),
            DRIVE_KEY,
            "left",
        )
        .join(get_best_qualifying_laps(data["qualifyings"]), DRIVE_KEY, "left")
    )
    retirement_rates = reconcile_retirements(
        data["retirements"], data["starterfields"], data["races"]
    )
    drives_with_season = join_summary(
        drives, select_race_details(data["races"], "season"), "race_id"
    )
    return drives_with_season.join(
        retirement_rates, ["season", "driver_id"], "left"
    ).select("race_id", *race_json.DRIVER_FIELDS)
