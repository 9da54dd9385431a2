"""Read and write lap tables bucketed by drive.

Nearly every analysis shuffles the laps by drive once. Bucketing moves that shuffle to write time. Spark stores
bucketing metadata only in its catalog, so the bucket count is also saved in a sidecar file, and the directory is
registered in the catalog just long enough to plan a read or a write. The table is external, so dropping it does
not delete any files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapwise.keys import DRIVE_KEY
from lapwise.sources import files

_BUCKET_METADATA_NAME = "_drive_buckets"


def write_bucketed_table(laps: DataFrame, path: str, num_buckets: int) -> None:
    """Overwrite the table with one sorted file per bucket."""
    writer = (
        laps.repartition(num_buckets, *DRIVE_KEY)
        .write.bucketBy(num_buckets, *DRIVE_KEY)
        .sortBy(*DRIVE_KEY, "lapno", "position")
    )
    with _temporary_catalog_table(laps.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=files.to_absolute_uri(laps.sparkSession, path),
        )
    files.publish_text(
        laps.sparkSession, files.join(path, _BUCKET_METADATA_NAME), str(num_buckets)
    )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the table was written by :func:`write_bucketed_table`."""
    return files.is_folder(spark, path) and files.exists(
        spark, files.join(path, _BUCKET_METADATA_NAME)
    )


def read_bucketed_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table through the catalog so that Spark can use its bucketing."""
    num_buckets = int(files.read_text(spark, files.join(path, _BUCKET_METADATA_NAME)))
    location = (
        files.to_absolute_uri(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(DRIVE_KEY)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"lapwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
