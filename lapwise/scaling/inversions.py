"""Count inversions (overtakes) between two orderings of a group, without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import cumulative_window, whole
from lapwise.scaling import running
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

# A block of 2**6 positions fits in one BIGINT bitmask.
_BLOCK_BITS = 6


def count_inversions(
    df: DataFrame, group_cols: Sequence[str], old_col: str, new_col: str
) -> DataFrame:
    """For each row, count the rows in its group that it ``passed`` and was ``passed_by``.

    A row passes another if its position is greater in ``old_col`` and smaller in ``new_col``. Positions must be
    integers that are unique within a group. An input row may produce several partial counts, which the caller
    must sum. ``df`` is evaluated more than once.
    """
    return _count_within_blocks(df, group_cols, old_col, new_col).unionByName(
        _count_across_blocks(df, group_cols, old_col, new_col)
    )


def _count_within_blocks(
    df: DataFrame, group_cols: Sequence[str], old_col: str, new_col: str
) -> DataFrame:
    """Count inversions within each block of 64 old positions. A typical race fits in one block.

    Each row maps to one bit. A cumulative bitwise OR in the new order gives a bitmask of the rows now ahead.
    """
    block_window = Window.partitionBy(
        *group_cols, F.shiftright(old_col, _BLOCK_BITS)
    ).orderBy(new_col)
    bit_index = F.pmod(old_col, F.lit(2**_BLOCK_BITS)).cast("int")
    row_bit = _shift_left(F.lit(1).cast("long"), bit_index)
    old_behind_mask = _shift_left(F.lit(-2).cast("long"), bit_index)
    new_prefix_mask = F.bit_or(row_bit).over(cumulative_window(block_window))
    new_behind_mask = (
        F.bit_or(row_bit).over(whole(block_window)).bitwiseXOR(new_prefix_mask)
    )
    return df.withColumns(
        {
            "passed": F.bit_count(
                new_behind_mask.bitwiseAND(F.bitwise_not(old_behind_mask))
            ).cast("long"),
            "passed_by": F.bit_count(new_prefix_mask.bitwiseAND(old_behind_mask)).cast(
                "long"
            ),
        }
    )


def _count_across_blocks(
    df: DataFrame, group_cols: Sequence[str], old_col: str, new_col: str
) -> DataFrame:
    """Count inversions across blocks as in merge sort, processing all merge levels in one pass.

    Level j pairs runs of 2**j blocks into a front half and a back half, so any two blocks are compared at exactly
    one level. At that level, a running count in the new order gives each row's inversions with the other half.
    Rows skip levels whose split point is farther away than the group's range of block displacements.
    """
    old_block = F.shiftright(old_col, _BLOCK_BITS)
    displacement = F.shiftright(new_col, _BLOCK_BITS) - old_block
    multi_block_groups = (
        df.groupBy(*group_cols)
        .agg(
            F.min(old_block).alias("_first"),
            (F.max(old_block) - F.min(old_block)).alias("_last"),
            (F.max(displacement) - F.min(displacement)).alias("_reach"),
        )
        .filter((F.col("_last") > 0) & (F.col("_reach") > 0))
    )
    block = old_block - F.col("_first")
    level = F.col("_level")
    split_point = F.col("_divide")
    merge_halves = (
        join_summary(df, multi_block_groups, list(group_cols))
        .withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.length(F.bin("_last")) - 1))
        )
        .withColumn(
            "_divide",
            _shift_left(
                F.call_function("shiftright", block, level).bitwiseOR(1), level
            ),
        )
        .filter(
            (split_point <= F.col("_last"))
            & (block - split_point).between(-F.col("_reach"), F.col("_reach") - 1)
        )
        .select(
            *df.columns, "_divide", (block >= split_point).cast("int").alias("_back")
        )
    )
    in_back_half = F.col("_back")
    in_front_half = 1 - F.col("_back")
    running_counts = running.add_window_aggregates(
        materialize(merge_halves),
        [*group_cols, "_divide"],
        [new_col],
        before={
            "_fronts_ahead": running.total(in_front_half),
            "_backs_ahead": running.total(in_back_half),
        },
        overall={"_fronts": running.total(in_front_half)},
    )
    return running_counts.select(
        *df.columns,
        (in_back_half * (F.col("_fronts") - F.col("_fronts_ahead"))).alias("passed"),
        (in_front_half * F.col("_backs_ahead")).alias("passed_by"),
    )


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)
