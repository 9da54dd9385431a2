"""Scale the task count with the input size to bound the data that each task sorts or collects.

Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. Lap data compresses so well that
a partition is many times larger in memory. The same applies to input splits, which a task buffers in full when it
feeds a shuffle with more than 200 partitions.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.workspace import temporary_setting

# Session config key and default for the target compressed shuffle bytes per task.
TASK_BYTES_SETTING = "spark.lapwise.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 2
# A scan-only task buffers rows just once, so it can read this multiple of the target bytes per task.
_SCAN_SIZE_FACTOR = 2


@contextmanager
def sized_shuffles(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and shuffle partitioning to the size of the source tables of ``rows``."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get(_PARTITIONS_SETTING)), _estimate_task_count(rows)
    )
    with (
        temporary_setting(spark, _PARTITIONS_SETTING, str(num_partitions)),
        _cap_byte_setting(
            spark, _ADVISORY_PARTITION_BYTES_SETTING, _get_task_bytes(spark)
        ),
        _cap_byte_setting(
            spark,
            _MAX_PARTITION_BYTES_SETTING,
            _SCAN_SIZE_FACTOR * _get_task_bytes(spark),
        ),
    ):
        yield


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the next step's keys. Use instead of :func:`sized_shuffles` for a plan that runs later.

    Does nothing if the input needs at most one task per core or is already bucketed by these keys.
    """
    spark = rows.sparkSession
    num_tasks = _estimate_task_count(rows)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_PARTITIONS_SETTING))
    ):
        return rows
    bucket_specs = (
        relation.bucketSpec().get()
        for relation in _get_file_relations(rows)
        if relation.bucketSpec().isDefined()
    )
    if any(
        spec.bucketColumnNames().mkString(",") == ",".join(keys)
        for spec in bucket_specs
    ):
        return rows
    return rows.repartition(num_tasks, *keys)


def _cap_byte_setting(
    spark: SparkSession, setting: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size setting at ``max_bytes``. A smaller value is left unchanged."""
    current_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(setting)
    )
    return temporary_setting(spark, setting, str(min(current_bytes, max_bytes)))


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_task_count(rows: DataFrame) -> int:
    max_table_bytes = max(
        (relation.sizeInBytes() for relation in _get_file_relations(rows)), default=0
    )
    return math.ceil(
        max_table_bytes * _SHUFFLE_EXPANSION_FACTOR / _get_task_bytes(rows.sparkSession)
    )


def _get_file_relations(rows: DataFrame) -> list:
    """Return the plan's file relations for sizing, since Spark estimates a join as the product of its input sizes."""
    java_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(i) for i in range(java_leaves.size()))
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    return [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
