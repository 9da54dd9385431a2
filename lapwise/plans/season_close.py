"""Merge the current season's finished races into the timing database so that all archive jobs can read them."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import DataCheckError
from lapwise.keys import DRIVE_KEY
from lapwise.operators import timing
from lapwise.operators.races import select_race_details
from lapwise.operators.results import FINISHED
from lapwise.scaling.joins import join_summary
from lapwise.session import run_concurrently
from lapwise.sources.parquet import require_distinct_folders, write_table, write_tables
from lapwise.sources.schemas import DATABASE_KEYS, DATABASE_TABLES, SCHEMAS
from lapwise.sources.workspace import materialize

logger = logging.getLogger(__name__)


def archive_finished_races(data: TimingData, output: str) -> DataFrame:
    """Write a copy of the seven database tables, merging in the races that have a final result.

    Laps, results, distance and yellow-phase bounds for those races come from ``lap_feed`` and ``race_rulings``.
    All other data is copied unchanged, and the feed's remaining races are listed in the ``open_races`` table. Tables
    are fully overwritten, so reruns are idempotent. Returns a per-race summary of the output.
    """
    require_distinct_folders(data.spark, data.folder, output)
    source_tables = data.require(*DATABASE_TABLES)
    messages = data["lap_feed"]
    final_results = data.official_results.filter(~F.col("provisional"))
    results = materialize(
        final_results.join(
            select_race_details(source_tables["races"]), "race_id", "left_semi"
        )
    )
    closed_races = materialize(results.select("race_id").distinct())
    scoped_data = data.with_tables(
        lap_feed=join_summary(messages, closed_races, "race_id", "left_semi")
    )
    tables = source_tables | _merge_closed_races(scoped_data, results, closed_races)
    output_tables = write_tables(
        {name: _conform_to_schema(df, name) for name, df in tables.items()}, output
    )
    run_concurrently(
        *(partial(_check_unique_key, df, name) for name, df in output_tables.items())
    )

    open_races = (
        messages.select("race_id")
        .dropna()
        .distinct()
        .join(closed_races, "race_id", "left_anti")
    )
    if count := write_table(open_races, output, "open_races").count():
        logger.warning(
            "%d races of the feed are unknown or not over; see the table open_races",
            count,
        )
    return _build_summary(output_tables, closed_races)


def _merge_closed_races(
    data: TimingData, results: DataFrame, closed_races: DataFrame
) -> dict[str, DataFrame]:
    starters = data["starterfields"]
    phases = data["fcyphases"]
    laps = materialize(timing.with_race_time(data.feed_laps))
    new_laps = _conform_to_schema(timing.archive_laps(laps, starters, phases), "laps")
    distances = (
        timing.count_driven_laps(laps, starters)
        .select(F.col("race_id").alias("id"), "nolaps")
        .distinct()
    )
    phase_bounds = timing.compute_fcy_race_progress(
        laps.filter(timing.is_timed()), phases
    ).drop("race_id", "type")
    return {
        "laps": join_summary(
            data["laps"], closed_races, "race_id", "left_anti"
        ).unionByName(new_laps),
        "starterfields": _merge(
            starters,
            results.select(*DRIVE_KEY, "status", "resultposition", "completedlaps"),
            DRIVE_KEY,
        ),
        "races": _merge(data["races"], distances, ["id"]),
        "fcyphases": _merge(
            phases, phase_bounds.withColumnRenamed("phase_id", "id"), ["id"]
        ),
    }


def _merge(rows: DataFrame, updates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``rows`` on ``key_cols``. Nulls in an update overwrite existing values."""
    update_cols = [name for name in updates.columns if name not in key_cols]
    joined = rows.join(
        updates.select(*key_cols, F.struct(*update_cols).alias("change")),
        key_cols,
        "full",
    )
    change = F.col("change")
    return joined.withColumns(
        {
            name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
            for name in update_cols
        }
    )


def _conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing columns with nulls."""
    filled = rows.withColumns(
        {
            column: F.lit(None)
            for column in SCHEMAS[name].names
            if column not in rows.columns
        }
    )
    return filled.select(
        *(F.col(field.name).cast(field.dataType) for field in SCHEMAS[name])
    )


def _check_unique_key(rows: DataFrame, name: str) -> None:
    duplicate_key = (
        rows.groupBy(*DATABASE_KEYS[name])
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
        .first()
    )
    if duplicate_key is not None:
        raise DataCheckError(
            f"table '{name}' has the key {duplicate_key.asDict()} more than once"
        )


def _build_summary(tables: dict[str, DataFrame], closed_races: DataFrame) -> DataFrame:
    aggregates_by_table = {
        "laps": [F.count("*").alias("laps")],
        "starterfields": [
            F.count("*").alias("starters"),
            F.count_if(F.col("status") == FINISHED).alias("finishers"),
            F.min(F.when(F.col("resultposition") == 1, F.col("driver_id"))).alias(
                "winner_id"
            ),
        ],
        "fcyphases": [F.count("startlap").alias("placed_phases")],
    }
    summary = select_race_details(tables["races"], "nolaps").join(
        closed_races.withColumn("closed", F.lit(True)), "race_id", "left"
    )
    for name, aggregates in aggregates_by_table.items():
        summary = summary.join(
            tables[name].groupBy("race_id").agg(*aggregates), "race_id", "left"
        )
    count_cols = ["laps", "starters", "finishers", "placed_phases"]
    return (
        summary.fillna(False)
        .fillna(0, count_cols)
        .select("race_id", "closed", "nolaps", *count_cols, "winner_id")
    )
