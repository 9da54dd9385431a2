"""DataFrame helpers shared by the operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lapwise.sources.workspace import temporary_setting

MOST_PARCELS = 1024
_BATCH_BYTES = 4 << 20
_REPACK_BATCH_BYTES = 8 << 20
_MOST_TASKS = 2000
_MOST_FILTER_WORDS = 1 << 20
_MAX_IDS_PER_WORD = 64


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def select_id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns, aliased as ``id`` and ``text``."""
    return documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )


def long_array_literal(values: np.ndarray) -> Column:
    """Build a constant array column, sent to the JVM as one JSON string to avoid a call per element."""
    return F.from_json(F.lit(str(values.tolist())), "array<long>")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run within this context.

    By default, text batches are ten times larger, and both the JVM and the Python worker hold copies of them.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def anti_join_ids(rows: DataFrame, excluded_ids: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose id is not in ``excluded_ids``, avoiding a shuffle for most of them.

    A broadcast Bloom filter of bounded size lets nearly all retained rows skip the shuffle, so only possible matches
    go through the exact anti join. Falls back to a plain anti join if there are too many ids for the filter to help.
    """
    excluded_ids, n_excluded = excluded_ids.select(id_col), excluded_ids.count()
    if n_excluded > _MOST_FILTER_WORDS * _MAX_IDS_PER_WORD:
        return rows.join(excluded_ids, id_col, "left_anti").to(rows.schema)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    n_words = min(n_excluded // 2 + 1, _MOST_FILTER_WORDS)
    id_hash = F.xxhash64(F.col(id_col).cast("long"))
    slot = F.pmod(id_hash, F.lit(n_words))
    one = F.lit(1).cast("long")
    bit_a, bit_b = (
        F.call_function("shiftleft", one, F.shiftright(id_hash, shift).cast("int"))
        for shift in (48, 56)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom = F.broadcast(
        excluded_ids.groupBy(slot.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    probed = rows.join(bloom, slot == F.col(word_col), "left")
    is_hit = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    misses, hits = (
        probed.filter(condition).drop(word_col, bits_col)
        for condition in (~is_hit, is_hit)
    )
    return misses.unionByName(hits.join(excluded_ids, id_col, "left_anti"))


def group_by_block(rows: DataFrame, n_blocks: int, key: str) -> GroupedData:
    """Group by a zero-based block id, assigning blocks to partitions round-robin.

    Hash partitioning would leave a third of the tasks idle while the stage waits on stragglers with five or six blocks.
    """
    keyed_rows = rows.withColumn(key, F.col(key).cast("int"))
    return keyed_rows.repartitionById(task_count(rows, n_blocks), key).groupBy(key)


def in_groups(rows: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` across roughly ``n_tasks`` tasks, even if the groups are small in bytes."""
    return rows.repartition(task_count(rows, n_tasks), *keys).groupBy(*keys)


def shuffle_to_blocks(
    pack: Callable[[int], DataFrame],
    repack: Callable[[pa.RecordBatch, int], pa.RecordBatch],
    n_blocks: int,
) -> GroupedData:
    """Group chunks of packed records by ``block``, using as many shuffle rounds as needed to keep the chunks large.

    Partitioning directly into a million blocks would leave one record per chunk. Instead, ``pack(stride)`` builds
    chunks keyed by ``block // stride``, and ``repack(batch, stride)`` splits a batch of one group's chunks at a finer
    stride, until the stride is 1. The fan-out of each round is at most ``MOST_PARCELS``.
    """
    n_rounds = max(math.ceil(math.log(n_blocks, MOST_PARCELS)), 1)
    fan_out = math.ceil(n_blocks ** (1 / n_rounds))

    def reshuffle(chunks: DataFrame, stride: int) -> DataFrame:
        def repack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = len(batch) * _REPACK_BATCH_BYTES // batch.nbytes + 1
                yield from (
                    repack(batch.slice(offset, step), stride)
                    for offset in range(0, len(batch), step)
                )

        salted_chunks = chunks.withColumn(
            "part", F.spark_partition_id() % (stride * fan_out)
        )
        return in_groups(salted_chunks, n_blocks, "block", "part").applyInArrow(
            repack_batches, chunks.schema
        )

    initial_stride, *finer_strides = (
        fan_out**exponent for exponent in reversed(range(n_rounds))
    )
    return group_by_block(
        reduce(reshuffle, finer_strides, pack(initial_stride)), n_blocks, "block"
    )


def task_count(rows: DataFrame, requested: int) -> int:
    """Cap the requested task count at the larger of ``_MOST_TASKS`` and the session's shuffle partition count."""
    return min(
        requested,
        max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MOST_TASKS
        ),
    )
