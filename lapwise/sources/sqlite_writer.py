"""Write timing databases as SQLite files, one per season.

A SQLite file allows only one writer, so the data sent to that task is kept to a minimum. Upstream tasks sort their
partitions and serialise them in parallel into small, compressed columnar parts, which avoids a row-level shuffle. One
task per season then appends those parts to the file sequentially.

SQLite can only write to a mounted file system. For any other output location, the task builds its file in the shared
folder and uploads it in chunks. If that folder is not mounted either, or Arrow cannot access the output, the database
is built in memory and written by Spark. This fallback limits a season to 2 GB.
"""

import sqlite3
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.sources import files, task_files
from lapwise.sources.database_files import find_executor_readable_paths
from lapwise.sources.schemas import DATABASE_KEYS, FOREIGN_KEYS, PARENT_TABLES
from lapwise.sources.workspace import create_scratch_folder

# Partition column that routes each row to its season's file.
FILE_SEASON = "file_season"

_COLUMN_TYPES = {"bigint": "INTEGER", "double": "REAL", "string": "TEXT"}
_PART_SCHEMA = f"{FILE_SEASON} long, first_key long, part binary"
# Spark's text writer appends a newline to each value. With this padding before it, SQLite sees an unused empty block.
_PADDING = bytes(511)
_UPLOAD_BYTES = 8 << 20
# Every SQLite version supports at least this many bind parameters per statement.
_MAX_BIND_PARAMETERS = 999
_DOUBLE_TYPE_METADATA = {b"type": b"double"}


def season_path(folder: str, season: int) -> str:
    """Return the path of a season's database file."""
    return files.join(folder, f"timing-{season}.sqlite")


def write_seasons(
    tables: Mapping[str, DataFrame], seasons: list[int], folder: str
) -> None:
    """Write one file with all tables per season. ``seasons`` must exactly match the seasons present in the data.

    Each file is built in a hidden staging folder and then replaces its previous version, so an interrupted run never
    leaves a partial file at the final path. Other seasons' files are not modified.
    """
    spark = next(iter(tables.values())).sparkSession
    ddl = "".join(
        _build_table_ddl(name, df.drop(FILE_SEASON).schema)
        for name, df in tables.items()
    )
    parts = reduce(
        DataFrame.unionByName,
        (_serialise_table(name, df) for name, df in tables.items()),
    )
    partition_id = (
        F.array_position(F.lit(seasons).cast("array<long>"), F.col(FILE_SEASON)).cast(
            "int"
        )
        - 1
    )
    sorted_parts = parts.repartitionById(
        len(seasons), partition_id
    ).sortWithinPartitions("table_name", "first_key")

    staging_dir = files.to_absolute_uri(
        spark, files.join(folder, f".drafts-{uuid.uuid4().hex}")
    )
    files.make_folder(spark, staging_dir)
    try:
        for season, staging_path in _write_staging_files(
            sorted_parts, seasons, ddl, staging_dir
        ).items():
            files.replace(spark, staging_path, season_path(folder, season))
    finally:
        files.remove_folder(spark, staging_dir)


def insert_rows(
    database: sqlite3.Connection, table: str, batch: pa.RecordBatch
) -> None:
    """Insert a batch whose columns match the table's. NaN is stored as null."""
    values = np.empty((len(batch), batch.num_columns), object)
    for index, column in enumerate(batch.columns):
        # The sqlite3 module binds NaN several times faster than None.
        if column.null_count:
            values[:, index].fill(np.nan)
        non_null = (
            column.is_valid().to_numpy(zero_copy_only=False)
            if column.null_count
            else slice(None)
        )
        values[non_null, index] = column.drop_null().to_numpy(zero_copy_only=False)
    max_rows = max(_MAX_BIND_PARAMETERS // batch.num_columns, 1)
    placeholders = f"({', '.join('?' * batch.num_columns)})"
    for chunk, rows_per_insert in zip(
        np.split(values, [len(values) - len(values) % max_rows]), (max_rows, 1)
    ):
        statement = f"INSERT OR FAIL INTO [{table}] VALUES {', '.join([placeholders] * rows_per_insert)}"
        database.executemany(
            statement, chunk.reshape(-1, rows_per_insert * batch.num_columns).tolist()
        )
    database.commit()


def _build_table_ddl(table: str, schema: StructType) -> str:
    keys = DATABASE_KEYS[table]
    definitions = [
        *(
            f"[{f.name}] {_COLUMN_TYPES[f.dataType.simpleString()]}{' NOT NULL' * (f.name in keys)}"
            for f in schema
        ),
        f"PRIMARY KEY ({', '.join(keys)})",
        *(
            f"FOREIGN KEY ({name}) REFERENCES {PARENT_TABLES[name]} (id)"
            for name in FOREIGN_KEYS.get(table, ())
        ),
    ]
    return "CREATE TABLE {} (\n    {}\n);\n".format(table, ",\n    ".join(definitions))


def _serialise_table(table: str, df: DataFrame) -> DataFrame:
    """Serialise a table into one binary part per Arrow batch and season."""
    keys = DATABASE_KEYS[table]

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for season in batch[FILE_SEASON].unique():
                season_batch = batch.filter(
                    pc.equal(batch[FILE_SEASON], season)
                ).drop_columns(FILE_SEASON)
                part = _serialise_batch(season_batch)
                yield pa.record_batch(
                    {
                        FILE_SEASON: [season.as_py()],
                        "first_key": season_batch[keys[0]][:1],
                        "part": [part],
                    }
                )

    parts = df.sortWithinPartitions(FILE_SEASON, *keys).mapInArrow(
        serialise_partition, _PART_SCHEMA
    )
    return parts.withColumn("table_name", F.lit(table))


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise to Parquet. Doubles have few digits here, so they compress far better as shortest lossless strings."""
    fields = [
        (
            pa.field(f.name, pa.string(), metadata=_DOUBLE_TYPE_METADATA)
            if f.type == "double"
            else f
        )
        for f in batch.schema
    ]
    encodings = {
        field.name: "DELTA_BINARY_PACKED" for field in fields if field.type == "int64"
    }
    encodings |= {
        field.name: "DELTA_LENGTH_BYTE_ARRAY"
        for field in fields
        if field.metadata == _DOUBLE_TYPE_METADATA
    }
    pq.write_table(
        pa.table(batch).cast(pa.schema(fields)),
        sink := pa.BufferOutputStream(),
        compression="zstd",
        use_dictionary=[field.name for field in fields if field.name not in encodings],
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialise_batches(part: bytes) -> list[pa.RecordBatch]:
    table = pq.ParquetFile(pa.BufferReader(part)).read(use_threads=False)
    fields = (
        (
            field.with_type(pa.float64())
            if field.metadata == _DOUBLE_TYPE_METADATA
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields)).to_batches()


def _write_staging_files(
    parts: DataFrame, seasons: list[int], ddl: str, staging_dir: str
) -> dict[int, str]:
    """Stage each season's database. Every task attempt writes its own file; return those of the accepted attempts."""
    spark, local_dir = parts.sparkSession, task_files.to_local_path(staging_dir)
    if needs_upload := not local_dir and staging_dir in find_executor_readable_paths(
        spark, [staging_dir]
    ):
        local_dir = task_files.to_local_path(create_scratch_folder(spark))

    def build_databases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for season, season_parts in groupby(rows, itemgetter(FILE_SEASON)):
            name = uuid.uuid4().hex
            with closing(
                sqlite3.connect(f"{local_dir}/{name}" if local_dir else ":memory:")
            ) as database:
                _append_parts(database, ddl, season_parts)
                result = name.encode() if local_dir else database.serialize() + _PADDING
            if local_dir and needs_upload:
                with (local_file := Path(local_dir, name)).open("rb") as stream:
                    task_files.write_file(
                        files.join(staging_dir, name),
                        iter(partial(stream.read, _UPLOAD_BYTES), b""),
                    )
                local_file.unlink()
            yield pa.record_batch({FILE_SEASON: [season], "outcome": [result]})

    results = parts.mapInArrow(build_databases, f"{FILE_SEASON} long, outcome binary")
    results = results.withColumn("outcome", F.col("outcome").cast("string"))
    if local_dir:
        return {
            season: files.join(staging_dir, name) for season, name in results.collect()
        }
    results.write.mode("append").partitionBy(FILE_SEASON).text(staging_dir)
    partition_dirs = {
        season: files.join(staging_dir, f"{FILE_SEASON}={season}") for season in seasons
    }
    return {
        season: files.join(path, *files.list_names(spark, path))
        for season, path in partition_dirs.items()
    }


def _append_parts(
    database: sqlite3.Connection, ddl: str, parts: Iterable[dict]
) -> None:
    # An incomplete staging file is never used, so disable journaling and sync to disk only at the end.
    database.executescript(
        f"PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF; PRAGMA cache_size = -65536; {ddl}"
    )
    for row in parts:
        for batch in _deserialise_batches(row["part"]):
            insert_rows(database, row["table_name"], batch)
    database.executescript("PRAGMA synchronous = FULL; PRAGMA user_version = 1")
