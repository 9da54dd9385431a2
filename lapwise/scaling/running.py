"""Running aggregates and ranks over ordered groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column
from lapwise.keys import earlier, whole
from lapwise.scaling.groups import transform_by_group_size
from lapwise.scaling.joins import join_null_safe
from lapwise.sources.workspace import materialize

_SLICE = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    of_nothing: int | None = None

    def over(self, frame: WindowSpec) -> Column:
        """Evaluate the aggregate over a window frame."""
        return F.coalesce(
            self.aggregate(self.value).over(frame), F.lit(self.of_nothing)
        )


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a sum aggregate that is 0 for an empty frame."""
    return MergeableAggregate(
        as_column(value),
        F.sum,
        lambda acc, partial_sum: F.coalesce(acc + partial_sum, partial_sum),
        of_nothing=0,
    )


def count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return total(F.lit(1))


def lowest(value: ColumnOrName) -> MergeableAggregate:
    """Return a minimum aggregate that is null for an empty frame."""
    return MergeableAggregate(as_column(value), F.min, F.least)


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a maximum aggregate that is null for an empty frame."""
    return MergeableAggregate(as_column(value), F.max, F.greatest)


def add_window_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group (``before``) and over the entire group (``overall``).

    Equivalent to a window partitioned by ``group``. ``order`` must be unique within a group. For ``source``, see
    :func:`~lapwise.scaling.groups.transform_by_group_size`.
    """
    agg_specs = {name: (agg, earlier) for name, agg in before.items()}
    agg_specs |= {name: (agg, whole) for name, agg in (overall or {}).items()}

    def apply_window(subset_df: DataFrame, *extra_partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*group, *extra_partition_cols).orderBy(*order)
        return subset_df.withColumns(
            {name: agg.over(frame(window)) for name, (agg, frame) in agg_specs.items()}
        )

    def apply_range_partitioned_window(subset_df: DataFrame) -> DataFrame:
        """Compute the window over range partitions, which stay balanced regardless of group skew.

        The window runs within each partition and is merged with partial aggregates from the group's other partitions.
        Range boundaries are sampled, so the partitions are materialized to keep them stable across reads.
        """
        partitioned = materialize(
            subset_df.repartitionByRange(*group, *order).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        cross_partition_window = Window.partitionBy(*group).orderBy(_SLICE)
        partials = partitioned.groupBy(*group, _SLICE).agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, (agg, _) in agg_specs.items()
            )
        )
        merged_struct = F.struct(
            *(
                agg.aggregate(F.col(name))
                .over(frame(cross_partition_window))
                .alias(name)
                for name, (agg, frame) in agg_specs.items()
            )
        )
        merged_partials = partials.select(
            *group, _SLICE, merged_struct.alias("_carried")
        )
        results = {name: F.col("_carried")[name] for name in agg_specs}
        results |= {
            name: agg.combine(results[name], F.col(name))
            for name, agg in before.items()
        }
        joined = join_null_safe(
            apply_window(partitioned, _SLICE),
            materialize(merged_partials),
            [*group, _SLICE],
        )
        return joined.withColumns(results).drop(_SLICE, "_carried")

    return transform_by_group_size(
        df,
        group,
        ordinary=apply_window,
        crowded=apply_range_partitioned_window,
        source=source,
    )


def add_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    return add_window_aggregates(df, group, order, {output_col: count()}).withColumn(
        output_col, F.col(output_col) + 1
    )


def rank_with_tolerance(
    df: DataFrame,
    group: Sequence[str],
    id_col: str,
    value_col: str,
    output_col: str,
    tolerance: float,
) -> DataFrame:
    """Add a rank as ``output_col``: 1 plus the number of rows in the group that are lower by more than ``tolerance``.

    Also adds ``best``, the group's minimum ``value_col``. ``id_col`` identifies a row within its group.

    Each row is exploded into two: one sorted at its value, which contributes to the running count, and one sorted
    ``tolerance`` below it, whose running count determines the rank.
    """
    exploded = df.withColumn(
        "_counted", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn(
        "_at",
        F.when(F.col("_counted") == 1, F.col(value_col)).otherwise(
            F.col(value_col) - tolerance
        ),
    )
    ranked = add_window_aggregates(
        exploded,
        group,
        ["_at", "_counted", id_col],
        {output_col: total("_counted")},
        {"best": lowest(value_col)},
    )
    return (
        ranked.filter(F.col("_counted") == 0)
        .withColumn(output_col, F.col(output_col) + 1)
        .drop("_counted", "_at")
    )
