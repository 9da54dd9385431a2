"""Give tasks random access to SQLite files on any Hadoop file system, using the cheapest available strategy.

1. Files on a mounted file system are opened in place.
2. Files that Arrow can access from the executors, such as on an object store, are read in place with byte-range reads.
3. Other files are read once by Spark (in parallel if large) and staged as chunks in the shared directory. The chunks
   are then accessed with byte-range reads.
4. If the Python workers can access neither the file nor the shared directory, Spark sends them the whole file for each
   read. In that case the file is limited to 2 GB and is not split.

SQLite can apply a rollback journal or write-ahead log only in the first case. Otherwise, a non-empty one is an error.
"""

import math
import re
import sqlite3
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from functools import cache, lru_cache, partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.errors import ConfigurationError, DataCheckError, MissingInputError
from lapwise.sources import files, sqlite_vfs, task_files
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import create_scratch_folder

PIECE_BYTES = 64 << 20
MAX_REPORTED_ERRORS = 5

# Pages are fetched in aligned blocks, which are kept in an LRU cache. No page is larger than a block.
_BLOCK_BYTES = 256 << 10
_MAX_CACHED_BLOCKS = 64
_MIN_PAGE_BYTES = 512
_LARGEST_VALUE = 2**31 - 1024
# Suffixes of SQLite sidecar files. The first two contain changes to the database.
_JOURNAL_SUFFIXES = ("-journal", "-wal")
_SIDECAR_SUFFIXES = (*_JOURNAL_SUFFIXES, "-shm")
_SOURCE_SCHEMA = "path string, size long, copy string, piece_bytes long"


class DatabaseFiles(NamedTuple):
    """Input rows for :func:`connect`, one per file: ``seek`` for seekable files, ``whole`` for those loaded in full."""

    seek: DataFrame
    whole: DataFrame | None

    def with_whole(self, work_items: DataFrame) -> DataFrame:
        """Union the work items for seekable files with one row for each file loaded in full."""
        return (
            work_items
            if self.whole is None
            else work_items.unionByName(self.whole, allowMissingColumns=True)
        )


def open_files(spark: SparkSession, paths: Iterable[str]) -> DatabaseFiles:
    """Prepare files for repeated reads, expanding directories and deduplicating paths."""
    file_paths = set()
    for path in (files.to_absolute_uri(spark, path) for path in paths):
        if files.is_folder(spark, path):
            names = files.list_names(spark, path)
            file_paths.update(
                files.join(path, name)
                for name in names
                if not name.endswith(_SIDECAR_SUFFIXES)
            )
        else:
            file_paths.add(path)
    if not file_paths:
        raise MissingInputError("no timing database file was given")
    remote_paths = sorted(
        path for path in file_paths if not task_files.to_local_path(path)
    )
    if missing_paths := [
        path for path in remote_paths if not files.exists(spark, path)
    ]:
        raise MissingInputError(
            "; ".join(
                f"{path}: file not found"
                for path in missing_paths[:MAX_REPORTED_ERRORS]
            )
        )
    for journal_path in (
        path + suffix for path in remote_paths for suffix in _JOURNAL_SUFFIXES
    ):
        if files.exists(spark, journal_path) and files.size(spark, journal_path):
            raise DataCheckError(
                f"{journal_path} may hold changes that would be missed; close the database before uploading it"
            )
    sources = [
        (path, None, None, None) for path in sorted(file_paths.difference(remote_paths))
    ]
    whole_files_df = None
    if remote_paths:
        sizes = {path: files.size(spark, path) for path in remote_paths}
        folder = create_scratch_folder(spark)
        readable_paths = find_executor_readable_paths(spark, [folder, *remote_paths])
        sources += [
            (path, sizes.pop(path), None, None)
            for path in remote_paths
            if path in readable_paths
        ]
        if folder in readable_paths:
            sources += _copy_in_chunks(spark, sizes, folder)
        elif sizes:
            whole_files_df = _read_binary_files(spark, sizes)
    return DatabaseFiles(
        create_literal_df(spark, sources, _SOURCE_SCHEMA), whole_files_df
    )


@contextmanager
def connect(source: dict) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection for a :class:`DatabaseFiles` row from within a task."""
    with ExitStack() as stack:
        if content := source.get("content"):
            connection = stack.enter_context(closing(sqlite3.connect(":memory:")))
            # Reset header bytes 18 and 19, which may enable WAL mode. In-memory databases do not support it.
            connection.deserialize(content[:18] + b"\x01\x01" + content[20:])
        elif local_path := task_files.to_local_path(source["path"]):
            if not Path(local_path).is_file():
                raise LookupError("file not found")
            connection = stack.enter_context(
                closing(
                    sqlite3.connect(f"{Path(local_path).as_uri()}?mode=ro", uri=True)
                )
            )
        elif source["size"]:
            connection = stack.enter_context(
                sqlite_vfs.connect(_make_range_reader(source, stack), source["size"])
            )
        else:
            raise LookupError("file is empty")
        yield connection


def find_executor_readable_paths(spark: SparkSession, paths: list[str]) -> set[str]:
    """Return the paths that executors can open. Their libraries and credentials may differ from the driver's."""

    @F.arrow_udf("boolean")
    def can_seek(path_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                sqlite_vfs.is_supported() and task_files.is_reachable(path)
                for path in path_batch.to_pylist()
            ]
        )

    paths_df = create_literal_df(spark, [(path,) for path in paths], "path string")
    return {row.path for row in paths_df.filter(can_seek("path")).collect()}


def _make_range_reader(source: dict, stack: ExitStack) -> Callable[[int, int], bytes]:
    @cache
    def open_chunk(chunk_idx: int) -> pa.NativeFile:
        path = f"{source['copy']}-{chunk_idx}" if source["copy"] else source["path"]
        return stack.enter_context(task_files.open_file(path))

    @lru_cache(_MAX_CACHED_BLOCKS)
    def read_block(start: int) -> bytes:
        chunk_idx, offset = divmod(start, source["piece_bytes"] or source["size"])
        return (
            open_chunk(chunk_idx).read_at(_BLOCK_BYTES, offset)
            if start < source["size"]
            else b""
        )

    def read_range(offset: int, length: int) -> bytes:
        offset_in_block = offset % _BLOCK_BYTES
        return read_block(offset - offset_in_block)[
            offset_in_block : offset_in_block + length
        ]

    return read_range


def _copy_in_chunks(
    spark: SparkSession, sizes: dict[str, int], folder: str
) -> list[tuple]:
    """Stage files as chunks and return their source rows. Tasks copy small files whole and large ones by byte range."""
    staging_prefixes = {
        path: files.join(folder, str(i)) for i, path in enumerate(sizes)
    }
    chunk_bytes = PIECE_BYTES

    def write_chunks(prefix: str, records: Iterable[tuple[int, bytes]]) -> list:
        for chunk_idx, chunk in groupby(
            records, lambda record: record[0] // chunk_bytes
        ):
            task_files.write_file(f"{prefix}-{chunk_idx}", (data for _, data in chunk))
        return []

    def stage_whole_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            content = memoryview(row["content"])
            chunks = (
                (offset, content[offset : offset + chunk_bytes])
                for offset in range(0, len(content), chunk_bytes)
            )
            yield from write_chunks(staging_prefixes[unquote(row["path"])], chunks)

    large_paths = [
        path
        for path, size in sizes.items()
        if size > chunk_bytes and size % _MIN_PAGE_BYTES == 0
    ]
    if large_paths:
        copy_rdds = [
            _read_binary_records(spark, path, sizes[path]).mapPartitions(
                partial(write_chunks, staging_prefixes[path])
            )
            for path in large_paths
        ]
        spark.sparkContext.union(copy_rdds).count()
    if small_file_sizes := {
        path: sizes[path] for path in sorted(sizes.keys() - large_paths)
    }:
        _read_binary_files(spark, small_file_sizes).mapInArrow(
            stage_whole_files, "path string"
        ).collect()
    return [
        (path, size, staging_prefixes[path], chunk_bytes)
        for path, size in sizes.items()
    ]


def _read_binary_records(spark: SparkSession, path: str, size: int) -> RDD:
    """Read ``(offset, bytes)`` records with one partition per chunk. DataFrame readers cannot split a binary file."""
    hadoop_conf = {
        "mapreduce.input.fileinputformat.inputdir": re.sub(
            r"[\\,]", r"\\\g<0>", _escape_glob(path)
        ),
        "mapreduce.input.fileinputformat.split.minsize": str(PIECE_BYTES),
        "mapreduce.input.fileinputformat.split.maxsize": str(PIECE_BYTES),
        "fixedlengthinputformat.record.length": str(math.gcd(size, _BLOCK_BYTES)),
    }
    classes = (
        "mapreduce.lib.input.FixedLengthInputFormat",
        "io.LongWritable",
        "io.BytesWritable",
    )
    return spark.sparkContext.newAPIHadoopRDD(
        *(f"org.apache.hadoop.{name}" for name in classes), conf=hadoop_conf
    )


def _read_binary_files(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    if oversized_paths := [
        path for path, size in sizes.items() if size > _LARGEST_VALUE
    ]:
        raise ConfigurationError(
            f"{oversized_paths[0]} is too large to be fetched whole. It has to consist of whole pages, and Arrow on the "
            "executors has to reach it or spark.checkpoint.dir"
        )
    return spark.read.load(list(map(_escape_glob, sizes)), "binaryFile").select(
        "path", "content"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
