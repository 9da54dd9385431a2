"""Helpers for text exports with one folder per race that scale to any number of races.

On a mounted disk, Hadoop without its native library spawns a process to set the permissions of every file and folder
it creates, which takes longer than writing a race. Tasks therefore write new exports directly to such disks.
Overwrites, and writes to all other file systems, go through Spark's writers.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.sources import files, task_files
from lapwise.sources.workspace import temporary_setting

_LISTING_TASKS_PER_CORE = 4


def can_write_directly(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is on a mounted disk and holds no data, as :func:`write_race_files` requires."""
    local_path = task_files.to_local_path(files.to_absolute_uri(spark, folder))
    return bool(local_path) and not any(Path(local_path).glob("[!._]*"))


def write_race_files(
    lines: DataFrame,
    folder_names: DataFrame,
    folder: str,
    extension: str,
    header: str = "",
) -> None:
    """Write one file per race in each partition of ``lines``, starting each file with ``header``.

    ``lines`` has ``race_id`` and ``line`` columns and must be sorted by ``race_id`` within partitions. ``folder_names``
    maps each ``race_id`` to its folder ``name``. Folders are staged and only published once all files are written.
    """
    spark = lines.sparkSession
    race_key = F.concat_ws("-", F.lit("race"), F.col("race_id").cast("long")).alias(
        "race"
    )
    staging_uri = files.to_absolute_uri(
        spark, files.join(folder, f".drafts-{uuid.uuid4().hex}")
    )
    staging_dir = Path(task_files.to_local_path(staging_uri))

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"part-{TaskContext.get().partitionId():05d}.{extension}"
        temp_path = staging_dir / uuid.uuid4().hex
        for race, chunks in groupby(_iter_race_buffers(batches), itemgetter(0)):
            with temp_path.open("wb") as stream:
                stream.write(header.encode())
                stream.writelines(buffer for _, buffer in chunks)
            (staging_dir / race).mkdir(exist_ok=True)
            temp_path.replace(staging_dir / race / filename)
        yield from ()

    def publish_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                (staging_dir / row["race"]).rename(
                    target := staging_dir.parent / row["name"]
                )
            except FileNotFoundError:
                # Another attempt of this task may have already renamed the folder.
                if not target.exists():
                    raise
        yield from ()

    encoded_df = lines.select(
        race_key, F.concat("line", F.lit("\n")).cast("binary").alias("text")
    )
    renames_df = folder_names.select(race_key, "name").repartition(
        spark.sparkContext.defaultParallelism, "race"
    )
    files.make_folder(spark, staging_uri)
    try:
        for df, partition_fn in (
            (encoded_df, stage_files),
            (renames_df, publish_folders),
        ):
            df.mapInArrow(partition_fn, "race string").write.format("noop").mode(
                "append"
            ).save()
    finally:
        files.remove_folder(spark, staging_uri)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism for readers created in this context, so each task lists many folders."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return temporary_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )


def _iter_race_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield each race in each batch with its lines concatenated into one buffer."""
    for batch in batches:
        race_runs = pc.run_end_encode(batch["race"])
        for race, (start, end) in zip(
            race_runs.values.to_pylist(), pairwise([0, *race_runs.run_ends.to_pylist()])
        ):
            lines = pa.ListArray.from_arrays([start, end], batch["text"])
            yield race, pc.binary_join(lines, pa.scalar(b"", batch["text"].type))[
                0
            ].as_buffer()
