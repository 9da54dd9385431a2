"""Backfill the backtest table one season at a time, resuming after an interruption."""

import json
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.keys import DRIVE_KEY, LAP_ORDER
from lapwise.operators import stints
from lapwise.operators.backtest import backtest_totals
from lapwise.operators.races import seasons
from lapwise.sources import files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.parquet import table_path
from lapwise.sources.workspace import materialize, short_lived_tables

Season = int | None

# The directory name that Spark reads back as a null partition value.
_NULL_SEASON_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MODELLED_COLUMNS = (
    "driver_code",
    "lap_time_s",
    "compound",
    "tireage",
    "is_pit",
    "pitstopduration",
)


class SeasonBackfill:
    """Backfills the ``backtest_totals`` table in ``output``, partitioned by season.

    A season is complete once it has a marker in ``finished_seasons``, which is written after its data.
    Partial output from an interrupted run has no marker and is overwritten by the next run. Races with a
    null season are processed last, as one partition.
    """

    def __init__(self, data: TimingData, output: str):
        self.data = data
        self.table = table_path(output, "backtest_totals")
        self.records = files.join(output, "finished_seasons")

    @cached_property
    def seasons(self) -> list[Season]:
        """All seasons, in processing order."""
        return [
            row.season
            for row in seasons(self.data["races"])
            .orderBy(F.asc_nulls_last("season"))
            .collect()
        ]

    def pending(self) -> list[Season]:
        """Return the seasons without a completion marker."""
        completed_partitions = set(files.list_names(self.data.spark, self.records))
        return [
            season
            for season in self.seasons
            if _partition_name(season) not in completed_partitions
        ]

    def run(self, max_seasons: int | None = None) -> list[Season]:
        """Backfill the pending seasons, up to ``max_seasons`` if set, and return those processed."""
        pending_seasons = self.pending()[:max_seasons]
        with short_lived_tables(self.data.spark):
            for season in self.write_each(pending_seasons):
                self.record(season)
        return pending_seasons

    def write_each(self, pending_seasons: Sequence[Season]) -> Iterator[Season]:
        """Backtest each season in turn, yielding it as soon as its partition is written.

        The lap table has no season column, so filtering by season requires a full scan. For multiple seasons, the
        laps are first materialized in a single scan, partitioned by season.
        """
        season_col = F.col("season")
        is_pending = season_col.isin(
            [season for season in pending_seasons if season is not None]
        ) | (season_col.isNull() & (None in pending_seasons))
        laps = self.data.clean_laps.filter(is_pending).select(
            *DRIVE_KEY, *LAP_ORDER, *_MODELLED_COLUMNS, season_col
        )
        if len(pending_seasons) > 1:
            laps = materialize(laps, "season")
        for season in pending_seasons:
            indexed_laps = stints.index_pace_laps(
                stints.number_stints(laps.filter(season_col.eqNullSafe(F.lit(season))))
            )
            partition_path = files.join(self.table, _partition_name(season))
            backtest_totals(stints.fit_stints(indexed_laps)).write.mode(
                "overwrite"
            ).parquet(partition_path)
            yield season

    def record(self, season: Season) -> None:
        """Write a durable completion marker for a season's partition."""
        marker = json.dumps(
            {"season": season, "finished_at": datetime.now(UTC).isoformat()}
        )
        files.publish_text(
            self.data.spark, files.join(self.records, _partition_name(season)), marker
        )

    def totals(self) -> DataFrame:
        """Read the backtest totals for the completed seasons."""
        spark = self.data.spark
        schema = self.data.backtest_totals.withColumn(
            "season", F.lit(None).cast("long")
        ).schema
        completed_paths = [
            files.join(self.table, name)
            for name in files.list_names(spark, self.records)
        ]
        if not completed_paths:
            return create_literal_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.table)
            .parquet(*completed_paths)
        )

    def summary(self) -> DataFrame:
        """Return counts and total times for each completed season."""
        return (
            self.totals()
            .groupBy("season")
            .agg(
                F.count_distinct("race_id").alias("races"),
                F.count("*").alias("drives"),
                *(
                    F.sum(name).alias(name)
                    for name in ("laps", "stints", "actual_total_s", "pred_total_s")
                ),
            )
        )


def _partition_name(season: Season) -> str:
    return f"season={_NULL_SEASON_PARTITION if season is None else season}"
