"""Read and write folders of Parquet tables, where table NAME is stored as the file or folder ``NAME.parquet``."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise.errors import ConfigurationError, MissingInputError
from lapwise.session import run_concurrently
from lapwise.sources import bucketing, files
from lapwise.sources.schemas import SCHEMAS

# Writes tables by name and returns them, read back from storage.
Writer = Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def require_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table, raising ``MissingInputError`` if it does not exist."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"table '{name}' not found at {path}")
    return path


def require_distinct_folders(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ConfigurationError`` if writing to ``output`` would overwrite the input tables in ``source``."""
    if source and files.to_absolute_uri(spark, source) == files.to_absolute_uri(
        spark, output
    ):
        raise ConfigurationError(
            f"the output would replace the input tables in {source}; name another folder"
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, preserving any bucketing."""
    path = require_table(spark, folder, name)
    if name == "laps" and bucketing.is_bucketed(spark, path):
        return bucketing.read_bucketed_table(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return it, read back from storage."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed_laps(laps: DataFrame, folder: str, num_buckets: int) -> DataFrame:
    """Write ``laps`` as a bucketed table so downstream analyses avoid a shuffle, and read it back."""
    bucketing.write_bucketed_table(laps, table_path(folder, "laps"), num_buckets)
    return read_table(laps.sparkSession, folder, "laps")


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return them, read back from storage."""
    return dict(
        zip(
            tables,
            run_concurrently(
                *(partial(write_table, df, folder, name) for name, df in tables.items())
            ),
        )
    )
