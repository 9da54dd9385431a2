"""Connected components of a graph of any size and diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the length of the longest path. Between iterations,
each task contracts its local edges like a map-side combiner, which resolves most small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import IterationCheckpoint

# Number of edges a task buffers before contracting them.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, src: str, dst: str, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its component. Root nodes have no row of their own."""
    checkpoint = IterationCheckpoint()

    def contract(edges_df: DataFrame) -> DataFrame:
        distinct_edges = checkpoint.advance(
            edges_df.filter(F.col("node") != F.col("root")).distinct()
        )
        # Coalesce into full chunks so that each task can merge more components locally.
        chunks = distinct_edges.coalesce(distinct_edges.count() // edges_per_chunk + 1)
        return checkpoint.advance(
            chunks.mapInArrow(
                lambda batches: _contract_edges(batches, edges_per_chunk),
                "node long, root long",
            )
        )

    contracted_edges = contract(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
    )
    while not _has_converged(contracted_edges):
        contracted_edges = contract(_small_star(_large_star(contracted_edges)))
    return contracted_edges


def compute_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a local 2 x N edge array into edges from each non-root node to the minimum id in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_edges = join_summary(edges, min_neighbours, "root", "left")
    return joined_edges.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_summary(edges, min_neighbours, "node").select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), edges_per_chunk):
            batch_slice = batch.slice(start, edges_per_chunk)
            chunk.append(
                np.stack(
                    [batch_slice["node"].to_numpy(), batch_slice["root"].to_numpy()]
                )
            )
            edge_count += len(batch_slice)
            if edge_count >= edges_per_chunk:
                yield _build_star_batch(np.hstack(chunk))
                chunk, edge_count = [], 0
    if chunk:
        yield _build_star_batch(np.hstack(chunk))


def _build_star_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(compute_star_edges(edges)), names=["node", "root"])
