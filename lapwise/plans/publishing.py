"""Publish the archive as one self-contained timing database per season, for use without a cluster."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import EmptySelectionError
from lapwise.functions.numbers import parse_number
from lapwise.keys import DRIVE_KEY
from lapwise.scaling.joins import join_lookups, join_per_drive
from lapwise.session import run_concurrently
from lapwise.sources import files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.parquet import write_table
from lapwise.sources.schemas import DATABASE_TABLES, FOREIGN_KEYS, SCHEMAS
from lapwise.sources.sqlite import TimingDatabase
from lapwise.sources.sqlite_writer import FILE_SEASON, season_path, write_seasons
from lapwise.sources.workspace import materialize

DATABASE_FOLDER = "databases"
UNPUBLISHED_TABLE = "unpublished_rows"


def publish_seasons(
    spark: SparkSession, source: str, output: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Write ``databases/timing-<season>.sqlite`` for the given seasons, defaulting to all seasons with a race.

    Each file contains the season's races and retirements, those races' rows from the other tables, and only the drivers
    they reference, with primary and foreign keys declared. Lap and race times are stored as reals and tyre ages as
    integers; invalid values and NaN become null. Republishing a season overwrites only that season's file.

    The ``unpublished_rows`` table lists every row in the archive that cannot be assigned to a file, with its
    ``table_name``, the ``row`` as JSON and a ``reason``: ``unknown_race``, ``no_season``, ``unknown_driver`` or, for an
    unreferenced driver, ``never_named``. Rows with a null ``driver_id`` are still published.

    Returns ``row_count`` and ``null_cells`` per ``season`` and ``table_name``, read back from the written files.
    """
    data = TimingData(spark, source)
    database_dir = files.join(output, DATABASE_FOLDER)
    data.require(*DATABASE_TABLES)
    available_seasons = sorted(
        row.season
        for row in data["races"].select("season").dropna().distinct().collect()
    )
    selected_seasons = available_seasons if seasons is None else sorted(set(seasons))
    if missing_seasons := [
        season for season in selected_seasons if season not in available_seasons
    ]:
        raise EmptySelectionError(f"season {missing_seasons[0]} has no races")

    assigned_tables = _assign_seasons(data, available_seasons)
    write_unpublished = partial(
        write_table, _list_unpublished_rows(assigned_tables), output, UNPUBLISHED_TABLE
    )
    if not selected_seasons:
        write_unpublished()
        return create_literal_df(
            spark, [], "season long, table_name string, row_count long, null_cells long"
        )
    is_published = F.isnull("reason") & F.col(FILE_SEASON).isin(selected_seasons)
    tables = {
        name: df.filter(is_published).select(*SCHEMAS[name].names, FILE_SEASON)
        for name, df in assigned_tables.items()
    }
    tables["laps"] = _parse_numeric_columns(tables["laps"])
    run_concurrently(
        write_unpublished,
        partial(write_seasons, tables, selected_seasons, database_dir),
    )

    table_sizes = TimingDatabase(
        spark, [season_path(database_dir, season) for season in selected_seasons]
    ).table_sizes()
    season_col = F.regexp_extract("path", r"timing-(-?\d+)\.sqlite\z", 1).cast("long")
    return table_sizes.select(
        season_col.alias("season"), "table_name", "row_count", "null_cells"
    )


def _assign_seasons(data: TimingData, seasons: list[int]) -> dict[str, DataFrame]:
    """Add the season and any rejection ``reason`` to every table's rows. Drivers get one row per season."""
    parent_tables = {
        "race_id": data["races"].selectExpr(
            "id AS race_id", "true AS known_race", f"season AS {FILE_SEASON}"
        ),
        "driver_id": data["drivers"].selectExpr(
            "id AS driver_id", "true AS known_driver"
        ),
    }
    has_no_season = ~F.coalesce(F.col(FILE_SEASON).isin(seasons), F.lit(False))
    rejection_rules = {
        "race_id": F.when(F.isnull("known_race"), "unknown_race"),
        FILE_SEASON: F.when(has_no_season, "no_season"),
        "driver_id": F.when(
            F.col("driver_id").isNotNull() & F.isnull("known_driver"), "unknown_driver"
        ),
    }

    def add_season_and_reason(name: str) -> DataFrame:
        foreign_keys = FOREIGN_KEYS.get(name, ())
        df = data[name]
        join_fn = join_per_drive if list(foreign_keys) == DRIVE_KEY else join_lookups
        df = (
            df
            if "race_id" in foreign_keys
            else df.withColumn(FILE_SEASON, F.col("season"))
        )
        reason = F.coalesce(
            *(
                rule
                for key, rule in rejection_rules.items()
                if key in (*foreign_keys, FILE_SEASON)
            )
        )
        return join_fn(
            df, optional=[parent_tables[key] for key in foreign_keys]
        ).withColumn("reason", reason)

    assigned_tables = {
        name: add_season_and_reason(name)
        for name in DATABASE_TABLES
        if name != "drivers"
    }
    referencing_dfs = (
        df.filter(F.isnull("reason"))
        for df in assigned_tables.values()
        if "driver_id" in df.columns
    )
    driver_seasons = reduce(
        DataFrame.union,
        (
            df.select(F.col("driver_id").alias("id"), FILE_SEASON)
            for df in referencing_dfs
        ),
    )
    drivers = data["drivers"].join(materialize(driver_seasons.distinct()), "id", "left")
    return {
        "drivers": drivers.withColumn("reason", F.when(has_no_season, "never_named")),
        **assigned_tables,
    }


def _list_unpublished_rows(assigned_tables: dict[str, DataFrame]) -> DataFrame:
    def select_rejected_rows(name: str) -> DataFrame:
        row_json = F.to_json(
            F.struct(*SCHEMAS[name].names), {"ignoreNullFields": "false"}
        )
        return (
            assigned_tables[name]
            .dropna(subset="reason")
            .select(F.lit(name).alias("table_name"), "reason", row_json.alias("row"))
        )

    return reduce(DataFrame.union, map(select_rejected_rows, assigned_tables))


def _parse_numeric_columns(laps: DataFrame) -> DataFrame:
    time_cols = {name: parse_number(name) for name in ("laptime", "racetime")}
    return laps.withColumns(
        time_cols | {"tireage": _to_exact_long(parse_number("tireage"))}
    )


def _to_exact_long(number: Column) -> Column:
    return F.when(
        (F.rint(number) == number) & (number >= -(2.0**63)) & (number < 2.0**63),
        number.try_cast("long"),
    )
