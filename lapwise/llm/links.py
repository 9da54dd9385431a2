"""Compute each row's connected component and link count from the output of a similarity join.

A group of ``n`` near-duplicates has ``n * n`` links, so tasks never emit individual links. They emit *link summaries*
instead: rows with an ``id``, a partial count of its ``links`` and a ``peer`` that it is connected to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.arrays import lookup_positions
from lapwise.scaling.components import connected_components, compute_star_edges
from lapwise.sources.workspace import materialize

LINK_SCHEMA = "id long, links long, peer long"


def build_link_table(
    ids: np.ndarray, link_counts: np.ndarray, edges: np.ndarray
) -> pa.Table:
    """Build one link summary for each id that has links. ``edges`` is an array of ids with shape ``(2, n)``."""
    ids = ids[link_counts > 0]
    link_counts = link_counts[link_counts > 0]
    nodes, roots = compute_star_edges(edges)
    positions = lookup_positions(nodes, ids)
    peers = ids.copy()
    peers[positions >= 0] = roots[positions[positions >= 0]]
    return pa.table({"id": ids, "links": link_counts.astype(np.int64), "peer": peers})


def find_link_components(links_df: DataFrame) -> DataFrame:
    """Return the total ``links`` and the ``component_id`` (smallest reachable id) for each ``id`` in the summaries."""
    links_df = materialize(links_df)
    roots_df = connected_components(links_df, "id", "peer").withColumnRenamed(
        "node", "id"
    )
    totals_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    return totals_df.join(roots_df, "id", "left").select(
        "id", "links", F.coalesce("root", "id").alias("component_id")
    )
