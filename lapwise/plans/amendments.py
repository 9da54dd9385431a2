"""Incrementally update the stored laps and their stint models as amendments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.keys import STORED_LAP_KEY
from lapwise.operators import amendments as rules
from lapwise.operators.stints import stint_models
from lapwise.sources import files
from lapwise.sources.keyed_table import KeyedTable


class LapStore:
    """A copy of the lap table in ``folder`` that amendments are merged into."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, files.join(folder, "laps"), STORED_LAP_KEY)
        self.quarantine = KeyedTable(
            spark, files.join(folder, "invalid_amendments"), ["amend_id"]
        )

    def initialise(self, laps: DataFrame) -> None:
        """Write the initial laps with all their columns, unless the table already exists."""
        if not self.table.exists():
            self.table.overwrite(rules.init_amendment_columns(laps))

    def merge(self, amendments: DataFrame) -> None:
        """Apply a batch of amendments and quarantine the invalid ones.

        Only changed laps are written. Merges are idempotent and batches may arrive in any order, so an
        interrupted merge is safe to retry.
        """
        self.quarantine.replace(rules.invalid_amendments(amendments))
        self.table.replace(rules.compute_lap_updates(self.table.read(), amendments))

    def laps(self) -> DataFrame:
        """Return the current laps, each with the ``amend_id`` that last changed it."""
        return rules.filter_active_laps(self.table.read())


class ModelStore:
    """The table of stint models in ``folder``. ``refreshed`` flags races refitted since the initial fit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, files.join(folder, "stint_models"), ["race_id"])

    def initialise(self, data: TimingData) -> None:
        """Fit and store the models for every race, unless the table already exists."""
        if not self.table.exists():
            self.table.overwrite(_build_models(data, refreshed=False))

    def refresh(self, amended_data: TimingData, amendments: DataFrame) -> None:
        """Refit the races affected by valid amendments, which must already be applied to ``amended_data``.

        All rows for a race are replaced atomically, so stale stints and drivers are removed and an
        interrupted refresh is safe to retry.
        """
        affected_races = (
            rules.filter_valid_amendments(amendments).select("race_id").distinct()
        )
        self.table.replace(
            _build_models(amended_data.only_races(affected_races), refreshed=True),
            affected_races,
        )

    def models(self) -> DataFrame:
        """Return the current stint models."""
        return self.table.read()


def _build_models(data: TimingData, refreshed: bool) -> DataFrame:
    return stint_models(data.fitted_stints).withColumn("refreshed", F.lit(refreshed))
