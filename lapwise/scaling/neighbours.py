"""Exact k-nearest-neighbour search over the earlier rows of each group, for groups of any size.

Each group is sorted along a Z-order curve and partitioned into leaves of bounded size, so nearby points tend to share
a leaf. Every query point first searches its own leaf, which is sufficient for single-leaf groups. Otherwise, it
traverses a tree of the leaves' bounding boxes, one join per level, pruning boxes that cannot contain a closer match
than those already found. Distances are computed in NumPy, one leaf at a time.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from lapwise.keys import whole
from lapwise.scaling import running
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

LEAF_SIZE = 1024
FAN_OUT = 16

_CURVE_BITS = 12


def find_earlier_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    time_col: str,
    coordinates: Sequence[Column],
    k: int,
    leaf_size: int = LEAF_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """For each row, find up to ``k`` nearest rows in the same group that have a lower ``time_col`` value.

    Returns ``key`` and ``match`` (structs of the two rows' key columns), the 1-based rank ``match_no`` and the
    Euclidean ``distance``. The group, time and coordinate columns must not contain nulls.
    """
    axes = [f"x{i}" for i in range(len(coordinates))]
    points = materialize(
        df.select(
            F.struct(*group_cols).alias("group"),
            F.struct(*key_cols).alias("key"),
            F.col(time_col).alias("era"),
            *(
                value.cast("double").alias(axis)
                for axis, value in zip(axes, coordinates)
            ),
        )
    )
    max_group_size = points.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= leaf_size:
        return _search_within_leaf(points.withColumn("leaf", F.lit(0)), axes, k)

    points = materialize(_partition_into_leaves(points, axes, leaf_size))
    local_matches = materialize(_search_within_leaf(points, axes, k))
    search_radii = local_matches.filter(F.col("match_no") == k).select(
        "key", F.col("distance").alias("reach")
    )
    query_points = (
        points.filter(F.col("group_size") > leaf_size)
        .join(search_radii, "key", "left")
        .fillna({"reach": math.inf})
    )
    candidate_leaves = _find_candidate_leaves(
        query_points, points, axes, k, math.ceil(max_group_size / leaf_size), fan_out
    )
    # Batch query points by source leaf so that batch size stays bounded even when many target the same leaf.
    query_batches = _collect_points(
        candidate_leaves.filter(F.col("node") != F.col("leaf")),
        ["node", "leaf"],
        axes,
        "seekers",
    )
    candidate_batches = _collect_points(
        points.withColumnRenamed("leaf", "node"), ["node"], axes, "candidates"
    )
    distance_window = Window.partitionBy("key").orderBy("distance", "match")
    return (
        local_matches.unionByName(
            _search_candidates(
                join_summary(query_batches, candidate_batches, ["group", "node"]),
                axes,
                k,
            )
        )
        .withColumn("match_no", F.row_number().over(distance_window))
        .filter(F.col("match_no") <= k)
    )


def _partition_into_leaves(
    points: DataFrame, axes: Sequence[str], leaf_size: int
) -> DataFrame:
    """Assign each group's points to leaves in Z-order. The grid bounds exclude the group's outliers."""
    bounds = points.groupBy("group").agg(
        *(
            F.percentile_approx(axis, [0.002, 0.998], 1000).alias(f"span_{axis}")
            for axis in axes
        )
    )
    width = F.greatest(
        F.lit(0.0),
        *(F.col(f"span_{axis}")[1] - F.col(f"span_{axis}")[0] for axis in axes),
    )
    scaled_coords = {
        axis: F.try_divide(F.col(axis) - F.col(f"span_{axis}")[0], width)
        for axis in axes
    }
    cells = {
        f"cell_{axis}": F.floor(
            F.least(F.greatest(coord, F.lit(0.0)), F.lit(1.0)) * (2**_CURVE_BITS - 1)
        )
        for axis, coord in scaled_coords.items()
    }
    # Parsing a binary string in base 2**d spaces its bits d positions apart so that they can be interleaved.
    z_value = sum(
        F.conv(F.bin(cell), 2 ** len(axes), 10).cast("long") * 2**i
        for i, cell in enumerate(cells)
    )
    encoded = (
        join_summary(points, bounds, "group")
        .withColumns(cells)
        .select(*points.columns, z_value.alias("curve"))
    )
    numbered = running.add_window_aggregates(
        encoded,
        ["group"],
        ["curve", *axes, "key"],
        {"before": running.count()},
        {"group_size": running.count()},
    )
    return numbered.select(
        *points.columns,
        "group_size",
        F.floor(F.col("before") / leaf_size).alias("leaf"),
    )


def _find_candidate_leaves(
    query_points: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    num_leaves: int,
    fan_out: int,
) -> DataFrame:
    """Pair each query point with every leaf (``node``) that may contain one of its nearest neighbours.

    Each bounding box uses one of its earliest points as a representative (``witness``). A query point keeps the
    boxes of its ``k`` nearest witnesses, plus any box strictly closer than the k-th witness. Other boxes at exactly
    that distance are pruned, so large numbers of duplicate points do not increase the search cost.
    """
    low, high = (
        {axis: F.col(f"{bound}_{axis}") for axis in axes} for bound in ("low", "high")
    )
    box_distance = _euclidean_norm(
        [
            F.greatest(low[axis] - F.col(axis), F.col(axis) - high[axis], F.lit(0.0))
            for axis in axes
        ]
    )
    witness_distance = _euclidean_norm(
        [F.col(axis) - F.col("witness")[axis] for axis in axes]
    )
    witness_window = Window.partitionBy("key").orderBy("to_witness", "child")

    subtree_sizes = [1]
    while subtree_sizes[-1] * fan_out < num_leaves:
        subtree_sizes.append(subtree_sizes[-1] * fan_out)
    frontier = query_points.select(
        "group", "key", "era", *axes, "leaf", "reach", F.lit(0).alias("node")
    )
    for subtree_size in reversed(subtree_sizes):
        boxes = (
            points.groupBy(
                "group", F.floor(F.col("leaf") / subtree_size).alias("child")
            )
            .agg(
                *(F.min(axis).alias(f"low_{axis}") for axis in axes),
                *(F.max(axis).alias(f"high_{axis}") for axis in axes),
                F.min(F.struct("era", F.xxhash64("key"), *axes)).alias("witness"),
            )
            .withColumn("node", F.floor(F.col("child") / fan_out))
        )
        frontier = (
            frontier.join(boxes, ["group", "node"])
            .withColumns({"to_box": box_distance, "to_witness": witness_distance})
            .filter(
                (F.col("witness.era") < F.col("era"))
                & (F.col("to_box") < F.col("reach"))
            )
            .withColumns(
                {
                    "witness_no": F.row_number().over(witness_window),
                    "assured": F.nth_value("to_witness", k).over(whole(witness_window)),
                }
            )
            .filter((F.col("witness_no") <= k) | (F.col("to_box") < F.col("assured")))
            .withColumn("node", F.col("child"))
            .select(*frontier.columns)
        )
    return frontier


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _collect_points(
    points: DataFrame, batch_cols: Sequence[str], axes: Sequence[str], output_col: str
) -> DataFrame:
    return points.groupBy("group", *batch_cols).agg(
        F.sort_array(F.collect_list(F.struct("era", "key", *axes))).alias(output_col)
    )


def _search_within_leaf(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    return _search_candidates(
        _collect_points(points, ["leaf"], axes, "seekers").withColumn(
            "candidates", F.col("seekers")
        ),
        axes,
        k,
    )


def _search_candidates(batched_df: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    key_type = batched_df.schema["seekers"].dataType.elementType["key"].dataType
    schema = (
        StructType()
        .add("key", key_type)
        .add("match", key_type)
        .add("match_no", IntegerType())
        .add("distance", DoubleType())
    )
    return batched_df.select("seekers", "candidates").mapInArrow(
        partial(_search_batches, axes=axes, k=k), schema
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], axes: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_points, candidates in zip(batch["seekers"], batch["candidates"]):
            yield _find_k_nearest(query_points.values, candidates.values, axes, k)


def _find_k_nearest(
    query_points: pa.StructArray,
    candidates: pa.StructArray,
    axes: Sequence[str],
    k: int,
) -> pa.RecordBatch:
    def apply_pairwise(operation: np.ufunc, field: str) -> np.ndarray:
        return operation.outer(
            query_points.field(field).to_numpy(), candidates.field(field).to_numpy()
        )

    sq_distances = np.where(apply_pairwise(np.greater, "era"), 0.0, np.inf)
    for axis in axes:
        sq_distances += apply_pairwise(np.subtract, axis) ** 2
    row_idx = np.arange(len(query_points))
    results = []
    for match_no in range(1, k + 1):
        match_idx = sq_distances.argmin(axis=1)
        results.append(
            (
                row_idx,
                match_idx,
                np.full(len(query_points), match_no, np.int32),
                sq_distances[row_idx, match_idx],
            )
        )
        sq_distances[row_idx, match_idx] = np.inf
    query_idx, match_idx, match_no, match_sq_distances = (
        np.concatenate(column) for column in zip(*results)
    )
    is_valid = np.isfinite(match_sq_distances)
    return pa.record_batch(
        {
            "key": query_points.field("key").take(query_idx[is_valid]),
            "match": candidates.field("key").take(match_idx[is_valid]),
            "match_no": match_no[is_valid],
            "distance": np.sqrt(match_sq_distances[is_valid]),
        }
    )
