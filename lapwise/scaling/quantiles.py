"""Exact quantiles for groups of any size."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import cumulative_window, whole
from lapwise.scaling.groups import transform_by_group_size
from lapwise.scaling.joins import join_null_safe
from lapwise.sources.workspace import materialize

# Log-scale bins have a relative width of about 1/16,000, and the same absolute width near zero. The number of
# bins is bounded by the range of a double, regardless of the row count.
_BINS_PER_E_FOLD = 2**14

Quantiles = Mapping[str, tuple[str, float]]


def aggregate_with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Quantiles,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``groupBy(group_cols).agg(*aggregates)`` plus exact quantiles, given as ``name: (column, probability)``.

    Results match ``percentile``: nulls are ignored, and the quantile is interpolated at sorted index
    ``probability * (n - 1)``. That function buffers a group's values in one task, so it is only used for groups of
    bounded size. For pre-aggregated input, ``weight`` names the column of row counts.
    """
    frequency = F.col(weight) if weight else F.lit(1)

    def aggregate_small_groups(subset_df: DataFrame) -> DataFrame:
        percentiles = (
            F.percentile(column, float(p), frequency).alias(name)
            for name, (column, p) in quantiles.items()
        )
        return subset_df.groupBy(*group_cols).agg(*aggregates, *percentiles)

    def aggregate_large_groups(subset_df: DataFrame) -> DataFrame:
        summary = subset_df.groupBy(*group_cols).agg(*aggregates)
        return join_null_safe(
            summary,
            _compute_quantiles_by_histogram(
                subset_df, group_cols, quantiles, frequency
            ),
            group_cols,
            "left",
        )

    return transform_by_group_size(
        df, group_cols, aggregate_small_groups, aggregate_large_groups
    )


def _compute_quantiles_by_histogram(
    df: DataFrame, group_cols: Sequence[str], quantiles: Quantiles, frequency: Column
) -> DataFrame:
    """Find the histogram bins that contain the target ranks, then sort only the distinct values in those bins."""
    measures = list(dict.fromkeys(column for column, _ in quantiles.values()))
    targets = {
        name: (F.col("_measure") == measures.index(column), p)
        for name, (column, p) in quantiles.items()
    }
    histogram_keys = [*group_cols, "_measure"]
    exploded_measures = F.posexplode(F.array(*measures).cast("array<double>")).alias(
        "_measure", "_value"
    )
    values = (
        df.select(*group_cols, frequency.alias("_rows"), exploded_measures)
        .filter(F.col("_value").isNotNull())
        .withColumn("_bin", _bin(F.col("_value")))
    )

    bin_window = Window.partitionBy(*histogram_keys).orderBy("_bin")
    bin_filters = [
        is_measure
        & (
            _contains_index(F.floor(_quantile_index(p)))
            | _contains_index(F.ceil(_quantile_index(p)))
        )
        for is_measure, p in targets.values()
    ]
    bins = materialize(
        values.groupBy(*histogram_keys, "_bin")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_end": F.sum("_rows").over(cumulative_window(bin_window)),
                "_n": F.sum("_rows").over(whole(bin_window)),
            }
        )
        .filter(reduce(or_, bin_filters))
        .select(
            *histogram_keys,
            "_bin",
            "_n",
            (F.col("_end") - F.col("_rows")).alias("_below")
        )
    )

    value_window = Window.partitionBy(*histogram_keys, "_bin").orderBy("_value")
    ranked = (
        join_null_safe(values, bins, [*histogram_keys, "_bin"])
        .groupBy(*bins.columns, "_value")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_end",
            F.col("_below") + F.sum("_rows").over(cumulative_window(value_window)),
        )
    )
    return ranked.groupBy(*group_cols).agg(
        *(_interpolate(*quantile).alias(name) for name, quantile in targets.items())
    )


def _bin(value: Column) -> Column:
    value = F.nanvl(value, F.lit(math.inf))
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_E_FOLD)


def _quantile_index(probability: float) -> Column:
    return (F.col("_n") - 1) * float(probability)


def _contains_index(index: Column) -> Column:
    """Return whether a zero-based sorted index falls in the range ``[_end - _rows, _end)``."""
    return (index >= F.col("_end") - F.col("_rows")) & (index < F.col("_end"))


def _interpolate(is_measure: Column, probability: float) -> Column:
    index = _quantile_index(probability)
    low = F.max(F.when(is_measure & _contains_index(F.floor(index)), F.col("_value")))
    high = F.max(F.when(is_measure & _contains_index(F.ceil(index)), F.col("_value")))
    fraction = F.max(F.when(is_measure, index - F.floor(index)))
    return F.when(low == high, low).otherwise((1 - fraction) * low + fraction * high)
