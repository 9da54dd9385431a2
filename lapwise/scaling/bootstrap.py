"""Distributed cluster bootstrap of the mean, for groups of any size.

Each replicate resamples exactly as many clusters as the group has. A group is split into blocks, each handled by
its own task. Tasks agree on the number of draws per block and replicate without coordination, because they all
traverse the same tree of binomial splits, seeded by position in the tree.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from lapwise.scaling import running

BLOCK_SIZE = 4096


def bootstrap_means(
    df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    replicates: int,
    seed: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one ``mean`` per group and ``replicate``, given one row per cluster with its ``total`` and ``size``.

    Sampling depends on the seed and the ordering by ``cluster_col``, never on partitioning or task retries.
    """
    indexed = running.add_window_aggregates(
        df,
        group_cols,
        [cluster_col],
        {"index": running.count()},
        {"n": running.count()},
    )
    sorted_clusters = F.sort_array(
        F.collect_list(
            F.struct("index", "total", F.col("size").cast("double").alias("size"))
        )
    )
    blocks = indexed.groupBy(
        F.struct(*group_cols).alias("group"),
        "n",
        F.floor(F.col("index") / block_size).alias("block"),
    ).agg(
        sorted_clusters["total"].alias("totals"), sorted_clusters["size"].alias("sizes")
    )
    schema = (
        StructType([blocks.schema["group"]])
        .add("replicate", LongType())
        .add("total", DoubleType())
        .add("size", DoubleType())
    )
    return (
        blocks.mapInArrow(
            partial(
                _resample_blocks,
                replicates=replicates,
                seed=seed,
                block_size=block_size,
            ),
            schema,
        )
        .groupBy("group", "replicate")
        .agg((F.sum("total") / F.sum("size")).alias("mean"))
        .select("group.*", "replicate", "mean")
    )


def _resample_blocks(
    batches: Iterator[pa.RecordBatch], replicates: int, seed: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block, n = batch["block"][row].as_py(), batch["n"][row].as_py()
            values = np.stack(
                [batch[name][row].values.to_numpy() for name in ("totals", "sizes")]
            )
            rng = np.random.default_rng([seed, block, block + 1])
            totals, sizes = np.transpose(
                [
                    values.take(rng.integers(values.shape[1], size=draws), axis=1).sum(
                        axis=1
                    )
                    for draws in _count_block_draws(
                        block, block_size, n, replicates, seed
                    )
                ]
            )
            group = batch["group"].take(np.full(replicates, row))
            yield pa.record_batch(
                {
                    "group": group,
                    "replicate": np.arange(replicates),
                    "total": totals,
                    "size": sizes,
                }
            )


def _count_block_draws(
    block: int, block_size: int, n: int, replicates: int, seed: int
) -> np.ndarray:
    """Return how many of each replicate's ``n`` draws fall in the given block."""
    draws = np.full(replicates, n)
    start, end = 0, -(-n // block_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start) * block_size / (min(end * block_size, n) - start * block_size)
        )
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_prob
        )
        start, end, draws = (
            (start, mid, left_draws) if block < mid else (mid, end, draws - left_draws)
        )
    return draws
