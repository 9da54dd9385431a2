"""Read and write clean laps as CSV files partitioned by race, for modelling tools outside Spark."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import compress, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapwise.errors import MissingInputError
from lapwise.functions.text import sanitize_folder_name, race_tag
from lapwise.keys import DRIVE_KEY
from lapwise.scaling import running
from lapwise.scaling.groups import get_max_group_rows
from lapwise.scaling.joins import join_summary
from lapwise.sources import files, race_folders
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import materialize, create_scratch_folder

EXPORT_FOLDER = "clean_laps_csv"
FOLDERS_PER_BATCH = 20_000

# The export schema, in file column order.
EXPORT_COLUMNS = {
    "season": "bigint",
    "date": "string",
    "location": "string",
    "nolaps": "bigint",
    "tracklength": "double",
    "driver_id": "bigint",
    "driver_code": "string",
    "driver_name": "string",
    "lap": "bigint",
    "position": "bigint",
    "lap_time_s": "double",
    "race_time_s": "double",
    "compound": "string",
    "tireage": "double",
    "is_pit": "boolean",
    "pitstopduration": "double",
    "nextcompound": "string",
    "gridposition": "bigint",
    "resultposition": "bigint",
    "race_id": "bigint",
}

_SORT_COLUMNS = ("driver_code", "driver_id", "lap", "position")
_PARTITION_COLUMN = "race"
_MAX_CONCURRENT_REQUESTS = 16
# A log of every partition that each race has been written to, so later exports can avoid a full directory listing.
_PARTITION_LOG_PATH = "_log/folders"
# Quotes are doubled, as spreadsheets and pandas expect. An explicit line separator preserves '\r' inside values.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# On a mounted disk, Hadoop writes a hidden checksum file for each data file by default. That doubles the file count,
# and a file edited by another tool would fail checksum verification on read.
_RAW_FILE_SYSTEM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class _ExportStats(NamedTuple):
    """Export row counts: ``laps`` per drive, ``race_laps`` per race, and the sum and maximum of ``race_laps``."""

    drives: DataFrame
    races: DataFrame
    total: int
    largest: int


def select_existing(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``rows``, in the order given."""
    existing_columns = set(rows.columns)
    return rows.select(*(name for name in columns if name in existing_columns))


def write_laps(
    laps: DataFrame,
    folder: str,
    races: DataFrame | None = None,
    drives: DataFrame | None = None,
) -> None:
    """Write each race to ``race=<id>_<tag>`` in ``folder``, overwriting only those races' partitions.

    A race whose ``race_id`` is in ``races`` but not in ``laps`` is truncated. If a race's tag has changed, its
    partition folder is renamed. Export columns missing from ``laps`` are skipped. ``drives`` optionally supplies
    precomputed ``laps`` counts per drive, along with the season, location and driver code.

    All truncation runs in a single job. Tasks cannot rename folders, so those names are streamed through the Spark
    driver, at most ``FOLDERS_PER_BATCH`` at a time.
    """
    spark = laps.sparkSession
    rows = _with_partition_column(laps)
    drives = drives or _count_laps(laps)
    race_sizes = materialize(_compute_race_sizes(drives, races))
    changed_df = (
        _read_partition_log(spark, folder)
        .join(race_sizes, "race_id")
        .where(~F.col("old").eqNullSafe(F.col(_PARTITION_COLUMN)))
    )
    changed_df = changed_df.select("old", _PARTITION_COLUMN)
    aggs = F.count("old"), F.sum("race_laps"), F.max("race_laps")
    num_changed, *row_counts = (
        race_sizes.unionByName(changed_df, allowMissingColumns=True)
        .agg(*aggs)
        .fillna(0)
        .first()
    )
    stats = _ExportStats(drives, race_sizes, *row_counts)
    stale_df = _find_stale_partitions(changed_df, folder) if num_changed else None
    _log_partitions(race_sizes, folder)
    if stale_df is None:
        _write_partitions(rows, stats, folder, "dynamic")
        return

    # Overwrite each partition in place before renaming it, so a failure between the steps cannot duplicate a race.
    to_rename = stale_df.dropna(subset=_PARTITION_COLUMN)
    to_truncate = stale_df.where(F.isnull(_PARTITION_COLUMN))
    in_place_df = (
        join_summary(rows, to_rename, _PARTITION_COLUMN, "left")
        .withColumn(_PARTITION_COLUMN, F.coalesce("old", _PARTITION_COLUMN))
        .drop("old")
    )
    _write_partitions(in_place_df, stats, folder, "dynamic")
    _write_header_only_files(
        to_truncate.select(F.col("old").alias(_PARTITION_COLUMN)),
        rows.drop(_PARTITION_COLUMN).columns,
        folder,
    )
    for batch in _iter_batches(to_rename):
        _for_each(
            batch,
            lambda old, new: files.rename(
                spark, _path(folder, old), _path(folder, new)
            ),
        )


def replace_export(
    laps: DataFrame, output: str, drives: DataFrame | None = None
) -> None:
    """Like :func:`write_laps`, but overwrite the entire ``clean_laps_csv`` export in ``output``."""
    drives = drives or _count_laps(laps)
    folder = files.join(output, EXPORT_FOLDER)
    race_sizes = _compute_race_sizes(drives)
    row_counts = (
        race_sizes.agg(F.sum("race_laps"), F.max("race_laps")).fillna(0).first()
    )
    _write_partitions(
        _with_partition_column(laps),
        _ExportStats(drives, race_sizes, *row_counts),
        folder,
        "static",
    )
    _log_partitions(race_sizes, folder)


def read_laps(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str] = tuple(EXPORT_COLUMNS),
    race_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Read a CSV export. Pass its ``columns`` if some were skipped when it was written.

    With ``race_ids``, only those races' partitions are listed and read. A race that was never exported returns no rows.

    CSV cannot distinguish null from an empty string. Empty fields are read as null, except in the compound columns,
    which are never null after cleaning.
    """
    written_columns = set(columns)
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in EXPORT_COLUMNS.items()
        if name in written_columns
    )
    paths = (
        [str(folder)] if race_ids is None else _find_race_paths(spark, folder, race_ids)
    )
    if not paths:
        return create_literal_df(spark, [], schema)
    with race_folders.batched_listing(spark):
        rows = (
            spark.read.schema(schema)
            .options(
                **_DIALECT,
                multiLine=True,
                mode="FAILFAST",
                enforceSchema=False,
                recursiveFileLookup=True,
            )
            .csv(paths)
        )
    return rows.fillna(
        "", [name for name in ("compound", "nextcompound") if name in written_columns]
    )


def _count_laps(laps: DataFrame) -> DataFrame:
    group_columns = select_existing(
        laps, [*DRIVE_KEY, "season", "location", "driver_code"]
    ).columns
    return materialize(laps.groupBy(*group_columns).agg(F.count("*").alias("laps")))


def _partition_value(rows: DataFrame) -> Column:
    tag = (
        [sanitize_folder_name(race_tag())]
        if {"location", "season"} <= set(rows.columns)
        else []
    )
    return F.concat_ws("_", F.col("race_id").cast("string"), *tag).alias(
        _PARTITION_COLUMN
    )


def _with_partition_column(laps: DataFrame) -> DataFrame:
    return select_existing(laps, EXPORT_COLUMNS).select("*", _partition_value(laps))


def _compute_race_sizes(drives: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """Return each race's partition value and ``race_laps``. Both are null for ``races`` that have no drives."""
    rows = drives.select(
        F.col("race_id").cast("long"), _partition_value(drives), "laps"
    )
    if races is not None:
        rows = rows.unionByName(races.select("race_id"), allowMissingColumns=True)
    return rows.groupBy("race_id").agg(
        F.max(_PARTITION_COLUMN).alias(_PARTITION_COLUMN),
        F.sum("laps").alias("race_laps"),
    )


def _path(folder: str, race: str) -> str:
    return files.join(folder, f"{_PARTITION_COLUMN}={race}")


def _log_partitions(races: DataFrame, folder: str) -> None:
    races.select("race_id", _PARTITION_COLUMN).dropna().write.mode("append").parquet(
        files.join(folder, _PARTITION_LOG_PATH)
    )


def _read_partition_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logged partition values (``old``) per ``race_id``, ignoring any that would allow path traversal."""
    log_path = files.join(folder, _PARTITION_LOG_PATH)
    schema = f"race_id long, {_PARTITION_COLUMN} string"
    log_df = (
        spark.read.schema(schema).parquet(log_path)
        if files.exists(spark, log_path)
        else create_literal_df(spark, [], schema)
    )
    return log_df.toDF("race_id", "old").where(F.col("old").rlike(r"\A[\w-]+\z"))


def _find_race_paths(
    spark: SparkSession, folder: str, race_ids: Iterable[int]
) -> list[str]:
    if not files.exists(spark, files.join(folder, _PARTITION_LOG_PATH)):
        raise MissingInputError(f"no export has been written at {folder}")
    requested_df = create_literal_df(
        spark, [(race_id,) for race_id in race_ids], "race_id long"
    )
    names = (
        _read_partition_log(spark, folder)
        .join(requested_df, "race_id", "left_semi")
        .select("old")
        .distinct()
    )
    return [
        path
        for row in names.collect()
        if files.exists(spark, path := _path(folder, row.old))
    ]


def _find_stale_partitions(changed_df: DataFrame, folder: str) -> DataFrame | None:
    """Return the existing ``old`` partitions of retagged or now-empty races with their new names, or None."""
    spark = changed_df.sparkSession
    names = materialize(changed_df.distinct())
    # The log also lists partitions that were already renamed, or that an interrupted export never created.
    scratch_path = None
    for batch in _iter_batches(names):
        if existing := list(
            compress(
                batch,
                _for_each(
                    batch, lambda old, new: files.exists(spark, _path(folder, old))
                ),
            )
        ):
            scratch_path = scratch_path or create_scratch_folder(spark)
            create_literal_df(spark, existing, names.schema).coalesce(1).write.mode(
                "append"
            ).parquet(scratch_path)
    return scratch_path and spark.read.schema(names.schema).parquet(scratch_path)


def _iter_batches(names: DataFrame) -> Iterator[list[Row]]:
    """Yield rows in batches. ``toLocalIterator`` fetches whole partitions, so repartition to the batch size first."""
    if count := names.count():
        rows = names.repartition(
            math.ceil(count / FOLDERS_PER_BATCH), "old"
        ).toLocalIterator()
        while batch := list(islice(rows, FOLDERS_PER_BATCH)):
            yield batch


def _for_each(batch: list[Row], request: Callable) -> list:
    """Call ``request`` for each row in a thread pool, since file system requests are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request, *zip(*batch)))


def _write_header_only_files(races: DataFrame, columns: list[str], folder: str) -> None:
    """Overwrite these races with header-only files. Spark skips empty partitions, so the header is written as a row."""
    partitions_df = races.repartition(
        races.sparkSession.sparkContext.defaultParallelism, _PARTITION_COLUMN
    )
    writer = partitions_df.select(
        _PARTITION_COLUMN, *(F.lit(name).alias(name) for name in columns)
    ).write.partitionBy(_PARTITION_COLUMN)
    writer = writer.options(
        **_DIALECT | {"header": False},
        **_RAW_FILE_SYSTEM_OPTIONS,
        partitionOverwriteMode="dynamic",
    )
    writer.mode("overwrite").csv(str(folder))


def _write_partitions(
    rows: DataFrame, stats: _ExportStats, folder: str, overwrite_mode: str
) -> None:
    if race_folders.can_write_directly(rows.sparkSession, folder):
        _write_new_export(rows.drop(_PARTITION_COLUMN), stats, folder)
        return
    (
        select_existing(
            _repartition_for_export(rows, stats), [*EXPORT_COLUMNS, _PARTITION_COLUMN]
        )
        .sortWithinPartitions(_PARTITION_COLUMN, *_build_sort_order(rows))
        .write.mode("overwrite")
        .partitionBy(_PARTITION_COLUMN)
        .options(
            **_DIALECT,
            **_RAW_FILE_SYSTEM_OPTIONS,
            partitionOverwriteMode=overwrite_mode,
            emptyValue="",
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(str(folder))
    )


def _write_new_export(rows: DataFrame, stats: _ExportStats, folder: str) -> None:
    line = F.concat_ws(
        ",", *(_format_csv_field(name, dtype) for name, dtype in rows.dtypes)
    ).alias("line")
    lines = (
        _repartition_for_export(rows, stats)
        .sortWithinPartitions("race_id", *_build_sort_order(rows))
        .select("race_id", line)
    )
    names = stats.races.dropna(subset=_PARTITION_COLUMN).withColumn(
        "name", F.concat(F.lit(f"{_PARTITION_COLUMN}="), _PARTITION_COLUMN)
    )
    race_folders.write_race_files(
        lines, names, folder, "csv", header=",".join(rows.columns) + "\n"
    )


def _format_csv_field(name: str, kind: str) -> Column:
    """Format a column as a CSV field, matching the output of Spark's writer with ``_DIALECT``."""
    text = F.col(name).cast("string")
    if kind == "string":
        needs_quotes = (
            text.contains(",")
            | text.contains('"')
            | text.contains("\n")
            | text.contains("\r")
        )
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(needs_quotes, quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _repartition_for_export(rows: DataFrame, stats: _ExportStats) -> DataFrame:
    """Repartition by race, splitting skewed races by drive across consecutive partitions to keep their files ordered."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_rows = get_max_group_rows(spark)
    drives, race_sizes, total_rows, largest_race_rows = stats
    num_partitions = min(
        num_partitions,
        max(total_rows // max_rows, spark.sparkContext.defaultParallelism),
    )
    partition_id = F.pmod(F.xxhash64("race_id"), F.lit(num_partitions))
    if largest_race_rows > max_rows and "driver_id" in rows.columns:
        skewed_df = join_summary(
            drives, race_sizes.where(F.col("race_laps") > max_rows), "race_id"
        )
        offsets_df = running.add_window_aggregates(
            skewed_df,
            ["race_id"],
            _build_sort_order(drives),
            {"laps_before": running.total("laps")},
        )
        num_splits = F.least(
            F.ceil(F.col("race_laps") / max_rows), F.lit(num_partitions)
        )
        first_partition = F.pmod(F.xxhash64("race_id"), num_partitions - num_splits + 1)
        drive_partition = first_partition + F.floor(
            F.col("laps_before") / F.col("race_laps") * num_splits
        )
        # Materialize the assignments so Spark knows their size and broadcasts them, avoiding a shuffle of the laps.
        assignments_df = materialize(
            offsets_df.select(*DRIVE_KEY, drive_partition.alias("task"))
        )
        rows = rows.join(assignments_df, DRIVE_KEY, "left")
        partition_id = F.coalesce("task", partition_id)
    return rows.repartitionById(num_partitions, partition_id.cast("int"))


def _build_sort_order(rows: DataFrame) -> list[Column]:
    return [
        F.col(name).asc_nulls_last() for name in _SORT_COLUMNS if name in rows.columns
    ]
