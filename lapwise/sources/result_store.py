"""A folder of result tables that separate runs update incrementally, keyed by race or by drive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise.session import run_concurrently
from lapwise.sources import files
from lapwise.sources.keyed_table import KeyedTable


def replace_results(
    tables: Mapping[str, DataFrame], folder: str, scope: DataFrame
) -> dict[str, DataFrame]:
    """Replace each table's rows for the keys in ``scope`` and return the new rows, read back from storage.

    The columns of ``scope`` form the key. Keys in ``scope`` with no new rows are deleted; other keys are unchanged.
    ``scope`` is evaluated once per table, so it should hold distinct keys and be cheap to read.
    """

    def upsert(name: str) -> DataFrame:
        return KeyedTable(
            scope.sparkSession, files.join(folder, name), scope.columns
        ).replace(tables[name], scope)

    return dict(
        zip(tables, run_concurrently(*(partial(upsert, name) for name in tables)))
    )


def read_results(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current snapshot of a result table, reflecting all runs so far."""
    return KeyedTable.open(spark, files.join(folder, name)).read()
