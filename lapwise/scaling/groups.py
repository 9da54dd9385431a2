"""Handle skew by separating oversized groups from those that fit in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.scaling.joins import join_null_safe
from lapwise.sources.workspace import materialize

# Spark config key and default for the maximum number of rows per group processed in a single task.
MAX_GROUP_ROWS_SETTING = "spark.lapwise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def transform_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    ordinary: Transform,
    crowded: Transform,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups within the size limit and the equivalent ``crowded`` to oversized groups.

    Distributing a group across the cluster takes extra passes, so it is only done for oversized groups. Nothing
    is materialized if there are none. Group sizes are counted on ``df``, or on the ``source`` it was filtered
    from. If no ``source`` is given and ``df`` is expensive to compute, materialize it first.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    group_sizes = (source or df).groupBy(*group_cols).agg(F.count("*").alias("_size"))
    skewed_keys = group_sizes.filter(F.col("_size") > max_rows).drop("_size")
    if skewed_keys.isEmpty():
        return ordinary(df)
    skewed_keys = materialize(skewed_keys)
    regular_df, skewed_df = (
        join_null_safe(df, skewed_keys, group_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(crowded(materialize(skewed_df)))
