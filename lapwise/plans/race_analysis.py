"""Race analysis job: clean the laps, rank the drivers, and write the chart tables and the CSV export."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.functions.text import race_tag
from lapwise.keys import DRIVE_KEY
from lapwise.operators import pace
from lapwise.operators.laps import (
    CLEAN_COLUMNS,
    lap_preview,
    laps_with_meta,
    starter_grid,
)
from lapwise.operators.races import with_race
from lapwise.scaling.joins import fits_in_broadcast, resolve_race_scope
from lapwise.scaling.sizing import sized_shuffles
from lapwise.session import run_concurrently
from lapwise.sources import files, lap_csv
from lapwise.sources.parquet import Writer, write_tables
from lapwise.sources.result_store import replace_results
from lapwise.sources.workspace import cached, materialize

INPUT_TABLES = ("laps", "races", "drivers", "starterfields", "fcyphases")

# An extra job that receives the analysed races' tables and their clean laps, cached and partitioned by drive.
LapJob = Callable[[TimingData, DataFrame], object]


def analyse_races(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Analyse every race in the ``source`` directory. See :func:`write_analysis`."""
    return write_analysis(TimingData(spark, source), output)


def write_analysis(
    data: TimingData, output: str, top: int = pace.TOP_DRIVERS
) -> DataFrame:
    """Write the analysis of every race that has clean laps, and return a summary with one row per race.

    Writes the tables ``fastest_drivers``, ``driver_trace``, ``fastest_driver_laps``,
    ``lap_time_distribution``, ``lap_time_outliers`` and ``race_summary`` to ``output``, with the CSV export in
    ``clean_laps_csv``. A rerun overwrites all of them.
    """
    with sized_shuffles(data["laps"]):
        return _analyse(
            data,
            top,
            partial(write_tables, folder=output),
            partial(lap_csv.replace_export, output=output),
        )


def upsert_analysis(
    data: TimingData,
    races: DataFrame,
    output: str,
    top: int = pace.TOP_DRIVERS,
    alongside: Sequence[LapJob] = (),
) -> DataFrame:
    """Upsert the :func:`write_analysis` results for each ``race_id`` in ``races``, leaving other races unchanged.

    The tables, including ``lap_preview``, are written to a :mod:`~lapwise.sources.result_store`. No input is read for
    other races. Jobs in ``alongside`` run concurrently and can reuse the cached laps instead of reading them again.
    """
    scope = resolve_race_scope(races)
    write = partial(replace_results, folder=output, scope=scope.ids)
    export = partial(
        lap_csv.write_laps,
        folder=files.join(output, lap_csv.EXPORT_FOLDER),
        races=scope.ids,
    )

    def write_preview(_: TimingData, laps: DataFrame) -> None:
        write({"lap_preview": lap_preview(laps)})

    return _analyse(
        data.within(scope, *INPUT_TABLES), top, write, export, write_preview, *alongside
    )


def export_clean_laps(
    data: TimingData, output: str, races: DataFrame | None = None
) -> DataFrame:
    """Write only the CSV export, with race, driver and grid metadata, and read it back as a DataFrame.

    Overwrites the export for the given ``races``, defaulting to all races with any stored lap, clean or not.
    """
    if races is None:
        scoped_data = data
        race_ids = data["laps"].select("race_id").distinct()
    else:
        scope = resolve_race_scope(races)
        scoped_data = data.within(scope, "laps", "races", "starterfields")
        race_ids = scope.ids
    with sized_shuffles(data["laps"]):
        lap_csv.write_laps(_select_export_rows(scoped_data), output, race_ids)
    return lap_csv.read_laps(data.spark, output)


def _select_export_rows(data: TimingData) -> DataFrame:
    return lap_csv.select_existing(
        data.clean_laps_with(starter_grid(data["starterfields"])),
        lap_csv.EXPORT_COLUMNS,
    )


def _analyse(
    data: TimingData,
    top: int,
    write: Writer,
    export: Callable[..., None],
    *alongside: LapJob
) -> DataFrame:
    """Write the tables and the export from one cached copy of the clean laps, repartitioned by drive once.

    Race and driver metadata is excluded from the cache, since only the export needs it.
    """
    data.require(*INPUT_TABLES)
    # If the ranking is too large to broadcast, keep the cached partitions uncoalesced so the join does not reshuffle them.
    can_broadcast = fits_in_broadcast(data["starterfields"])
    with cached(
        data.clean_laps.select(*CLEAN_COLUMNS).repartition(*DRIVE_KEY),
        merge_partitions=can_broadcast,
    ) as laps:
        totals = materialize(
            with_race(pace.driver_totals(laps), data["races"], "season", "location")
        )
        chart_job = partial(_write_charts, data, laps, totals, top, write)
        metadata_tables = (
            data["races"],
            data["drivers"],
            starter_grid(data["starterfields"]),
        )
        enriched_laps = laps_with_meta(laps.drop("driver_code"), *metadata_tables)
        extra_jobs = (partial(job, data, laps) for job in alongside)
        summary, *_ = run_concurrently(
            chart_job, partial(export, enriched_laps, drives=totals), *extra_jobs
        )
    return summary


def _write_charts(
    data: TimingData, laps: DataFrame, totals: DataFrame, top: int, write: Writer
) -> DataFrame:
    (ranking,) = write({"fastest_drivers": pace.fastest_drivers(totals, top)}).values()
    flagged_laps = pace.mark_outliers(laps)
    chart_tables = {
        "driver_trace": pace.build_lap_trace(
            pace.select_fastest_driver_laps(laps, ranking), data["fcyphases"]
        ),
        "fastest_driver_laps": pace.fastest_driver_laps(laps, ranking),
        "lap_time_distribution": pace.lap_time_distribution(flagged_laps),
        "lap_time_outliers": pace.lap_time_outliers(flagged_laps),
    }
    outliers = write(chart_tables)["lap_time_outliers"]
    (summary,) = write(
        {"race_summary": _build_summary(data, totals, ranking, outliers)}
    ).values()
    return summary


def _build_summary(
    data: TimingData, totals: DataFrame, ranking: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Build the per-race summary in one aggregation by unioning the four tables, each with its own columns."""
    rank_entry = F.struct(
        "pace_rank",
        "driver_id",
        "mean_lap_s",
        F.coalesce("driver_code", F.lit("?")).alias("code"),
    )
    input_dfs = [
        totals.select("race_id", "season", "location", "laps", "pit_laps"),
        ranking.select("race_id", rank_entry.alias("place")),
        data["fcyphases"].select("race_id", F.lit(True).alias("phase")),
        outliers.select("race_id", F.lit(True).alias("outlier")),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    ranked_drivers = F.sort_array(F.collect_list("place"))
    summary = unioned_df.groupBy("race_id").agg(
        race_tag(F.max("location"), F.max("season")).alias("race_tag"),
        F.count("laps").alias("drivers"),
        F.sum("laps").alias("laps"),
        F.sum("pit_laps").alias("pit_laps"),
        F.count("phase").alias("phases"),
        F.get(ranked_drivers, 0).driver_id.alias("fastest_driver_id"),
        F.get(ranked_drivers, 0).mean_lap_s.alias("fastest_mean_s"),
        F.concat_ws(",", ranked_drivers.code).alias("fastest_codes"),
        F.count("outlier").alias("outlier_laps"),
    )
    return summary.filter(F.col("drivers") > 0)
