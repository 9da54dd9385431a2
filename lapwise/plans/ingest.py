"""Ingest timing database files into the typed Parquet tables that all other jobs read."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lapwise.errors import EmptySelectionError
from lapwise.sources.constants import create_literal_df
from lapwise.sources.parquet import write_bucketed_laps, write_tables
from lapwise.sources.schemas import DATABASE_TABLES, SCHEMAS
from lapwise.sources.sqlite import Selection, TimingDatabase
from lapwise.sources.workspace import materialize


def ingest_database(
    spark: SparkSession,
    paths: Iterable[str],
    output: str,
    lap_buckets: int | None = None,
    seasons: Iterable[int] | None = None,
    fill_absent: bool = False,
) -> dict[str, DataFrame]:
    """Write the seven tables from the SQLite files to ``output`` and return the written tables.

    Each table is fully overwritten, so rerunning after an interruption at any point neither loses nor duplicates
    rows. Source files are not modified. Identical driver rows from different season files are deduplicated.

    With ``lap_buckets``, laps are bucketed by drive to avoid a shuffle in every downstream analysis. Each bucket is
    read by one task, so aim for a few hundred megabytes per bucket.

    With ``seasons``, filters are pushed down to SQLite to read only those seasons' races, related rows and retirements, plus
    all drivers. A season without races is an error. For ``fill_absent``, see :class:`~lapwise.sources.sqlite.TimingDatabase`.
    """
    database = TimingDatabase(spark, paths, fill_absent=fill_absent)
    selections = (
        {} if seasons is None else _build_season_selections(database, set(seasons))
    )
    tables = database.read(**dict.fromkeys(DATABASE_TABLES, Selection()) | selections)
    tables["drivers"] = tables["drivers"].distinct()
    if lap_buckets is None:
        return write_tables(tables, output)
    laps = write_bucketed_laps(tables.pop("laps"), output, lap_buckets)
    return write_tables(tables, output) | {"laps": laps}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, to reconcile ingested data with its source.

    Each table is scanned once. Values are partially aggregated before the shuffle, so a frequent value is
    shuffled only once per task.
    """
    table_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    unpivoted_dfs = [
        df.select(
            F.inline(
                F.array(
                    *(
                        _to_typed_cell(table_columns.index((table, field.name)), field)
                        for field in df.schema
                    )
                )
            )
        )
        for table, df in tables.items()
    ]
    is_null = (
        F.col("bigint").isNull() & F.col("double").isNull() & F.col("string").isNull()
    )
    profile = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_no", "bigint", "double", "string")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    column_lookup = create_literal_df(
        profile.sparkSession,
        [
            (column_no, *table_column)
            for column_no, table_column in enumerate(table_columns)
        ],
        "column_no int, table_name string, column_name string",
    )
    return column_lookup.join(profile, "column_no", "left").drop("column_no").fillna(0)


def _build_season_selections(
    database: TimingDatabase, seasons: set[int]
) -> dict[str, Selection]:
    """Build per-table season filters. Races are read first, since a race and its laps may be in different files."""
    seasons_df = create_literal_df(
        database.spark, [(season,) for season in seasons], "season long"
    )
    races = materialize(
        database.read(races=Selection(["id", "season"], seasons_df))["races"].toDF(
            "race_id", "season"
        )
    )
    if missing_seasons := seasons - {
        row.season for row in races.select("season").distinct().collect()
    }:
        raise EmptySelectionError(f"season {min(missing_seasons)} has no races")
    filters = {"season": seasons_df, "race_id": races.select("race_id")}
    return {
        name: Selection(only=filters[key])
        for name in DATABASE_TABLES
        for key in filters
        if key in SCHEMAS[name].names
    }


def _to_typed_cell(column_no: int, field: StructField) -> Column:
    """Wrap a column's value in a struct with one field per data type, to avoid casting numbers to strings."""
    field_type = field.dataType.simpleString()
    typed_cols = (
        (
            F.col(field.name)
            if type_name == field_type
            else F.lit(None).cast(type_name)
        ).alias(type_name)
        for type_name in ("bigint", "double", "string")
    )
    return F.struct(F.lit(column_no).alias("column_no"), *typed_cols)
