"""Access to a folder of timing tables and the derived DataFrames shared by most analyses."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapwise.errors import MissingInputError
from lapwise.operators import (
    backtest,
    classification,
    feed,
    laps,
    pace,
    stints,
    timing,
    yellows,
)
from lapwise.scaling.joins import RaceScope, build_race_filter
from lapwise.sources.constants import create_literal_df
from lapwise.sources.parquet import read_table
from lapwise.sources.schemas import SCHEMAS


class TimingData:
    """Lazy access to the tables in ``folder`` by name, e.g. ``data["laps"]``. Only accessed tables have to exist.

    The properties are lazy query plans, not materialised results. They expose every available column and rely on
    Spark's column pruning to read and compute only the ones the caller uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self._tables = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if the table is missing."""
        try:
            return self[name]
        except MissingInputError:
            return create_literal_df(self.spark, [], SCHEMAS[name])

    def require(self, *names: str) -> dict[str, DataFrame]:
        """Load several tables up front, so that a job fails on a missing one before writing any output."""
        return {name: self[name] for name in names}

    def with_tables(self, **tables: DataFrame) -> "TimingData":
        """Return a copy with the given tables overridden, for example by amended or filtered versions."""
        return TimingData(self.spark, self.folder, self._tables | tables)

    def only_races(self, races: DataFrame) -> "TimingData":
        """Return a copy with the laps filtered to the ``race_id`` values in ``races``."""
        return self.with_tables(laps=self["laps"].transform(build_race_filter(races)))

    def within(self, scope: RaceScope, *names: str) -> "TimingData":
        """Return a copy with the named tables filtered to ``scope``. Tables without a race id are not filtered."""

        def filter_to_scope(name: str, df: DataFrame) -> DataFrame:
            if name == "races":
                return scope.keep(
                    df.withColumnRenamed("id", "race_id")
                ).withColumnRenamed("race_id", "id")
            return scope.keep(df) if "race_id" in df.columns else df

        return self.with_tables(
            **{name: filter_to_scope(name, self[name]) for name in names}
        )

    def clean_laps_with(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return clean laps joined to race and driver metadata and any extra per-race or per-drive tables."""
        return laps.clean(
            laps.laps_with_meta(
                self["laps"], self["races"], self["drivers"], *extra_dfs
            )
        )

    def per_drive(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate clean laps to one row per drive before joining the race and driver metadata."""
        drives_df = aggregate(laps.clean(laps.race_laps(self["laps"])))
        return laps.drives_with_meta(drives_df, self["races"], self["drivers"])

    @cached_property
    def clean_laps(self) -> DataFrame:
        """Laps with a valid time and a known race and driver."""
        return self.clean_laps_with()

    @cached_property
    def driver_totals(self) -> DataFrame:
        """Lap counts and total, mean and best time per drive."""
        return self.per_drive(pace.driver_totals)

    @cached_property
    def tagged_laps(self) -> DataFrame:
        """Clean laps, tagged with the yellow-flag phases that cover them."""
        return yellows.tag_yellow_laps(
            self.clean_laps_with(yellows.yellow_spans(self["fcyphases"]))
        )

    @cached_property
    def green_laps(self) -> DataFrame:
        """Green-flag laps, driven at racing speed."""
        return yellows.green_laps(self.tagged_laps)

    @cached_property
    def racing_pace(self) -> DataFrame:
        """Median green-flag lap time per drive."""
        return pace.racing_pace(self.green_laps)

    @cached_property
    def stint_laps(self) -> DataFrame:
        """Clean laps, labelled with their stint numbers."""
        return stints.number_stints(self.clean_laps)

    @cached_property
    def indexed_laps(self) -> DataFrame:
        """Stint laps, with a ``fit_index`` on those used to fit the tyre degradation model."""
        return stints.index_pace_laps(self.stint_laps)

    @cached_property
    def fitted_stints(self) -> DataFrame:
        """One row per stint, with its fitted linear degradation model."""
        return stints.fit_stints(self.indexed_laps)

    @cached_property
    def reliable_stints(self) -> DataFrame:
        """Fitted stints with enough laps for a reliable fit."""
        return stints.filter_reliable_fits(self.fitted_stints)

    @cached_property
    def backtest_totals(self) -> DataFrame:
        """Actual and predicted race time per drive."""
        return backtest.backtest_totals(self.fitted_stints)

    @cached_property
    def feed_laps(self) -> DataFrame:
        """Live feed laps with all corrections and retractions applied."""
        return feed.current_laps(self["lap_feed"])

    @cached_property
    def timed_feed_laps(self) -> DataFrame:
        """Feed laps with a known race time."""
        return timing.get_timed_laps(self.feed_laps)

    @cached_property
    def official_results(self) -> DataFrame:
        """Results for each race in the feed, with any stewards' rulings applied."""
        rulings_df = self.optional("race_rulings")
        return classification.official_results(
            self.feed_laps, self["starterfields"], self["races"], rulings_df
        )

    @cached_property
    def classification(self) -> DataFrame:
        """The most likely status of each car in the feed, including races still in progress."""
        latest_df = feed.latest_messages(self["lap_feed"])
        return classification.classify(
            latest_df,
            self["starterfields"],
            self["races"],
            self.optional("race_rulings"),
        )
