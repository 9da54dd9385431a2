"""Exact near-duplicate detection on embeddings, using a dual-tree self-join over a cover tree.

The upper levels of the tree are DataFrames. At each level, nodes too large for one task are split around
well-separated centres, and the remaining candidate node pairs are expanded into pairs of their children. Covering
radii are used to prune a pair or accept it as fully linked, so a dense cluster of any size is counted without
pairwise comparisons. Below those levels, each node is a *cell* with its own :mod:`~lapwise.llm.cover_tree`, and each
candidate cell pair is traversed within a task.

Some nodes have no smaller cover: in high dimensions, noisy copies are all closer to the original than to each other.
A node that retains more than half of its parent's points is therefore marked *stalled* and hash-partitioned evenly
into children, each with its actual radius. On any input, node sizes thus halve at least every two levels.

Pruning effectiveness depends on the intrinsic dimension. For vectors spread uniformly over many dimensions, no cell
pair is pruned. Comparisons and shuffle volume are then quadratic, though task size and disk usage stay bounded.
"""

import math
import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.arrays import to_list_array, lookup_positions, ranges, splitmix64
from lapwise.llm.cover_tree import (
    MARGIN,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_node_pairs,
)
from lapwise.llm.frames import in_groups
from lapwise.llm.links import LINK_SCHEMA, build_link_table, find_link_components
from lapwise.llm.vectors import (
    to_unit_vectors,
    to_matrix,
    normalize_with_norms,
    select_valid_vectors,
)
from lapwise.scaling.components import EDGES_PER_CHUNK, compute_star_edges
from lapwise.scaling.joins import join_summary
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
)

# Maximum children per upper-level node, and the approximate number of points sampled to choose their centres.
_FANOUT = 64
_CENTRE_CANDIDATES = 1024
# Approximate vector components per band of cells. Each task handles a tile: the candidate pairs between two bands.
_BAND_COMPONENTS = 1 << 21
# Approximate number of replicas of each cell shuffled per wave.
_COPIES_PER_WAVE = 2


@keeps_only_result
def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = 8192,
) -> DataFrame:
    """Link all vector pairs whose cosine similarity, computed in double precision, is at least ``threshold``.

    Returns one row per id with ``n_links`` (the number of links to other vectors), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that is its own id). Each task holds a few cells of at most
    ``cell_rows`` vectors.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links. Shorter vectors
    are zero-padded. Duplicate ids count once, rows with a null id are dropped, and other columns are ignored. Empty
    input produces an empty result.
    """
    if not -1 < threshold < 1 - MARGIN:
        raise ValueError("the threshold must be a cosine between -1 and 1")
    points = select_valid_vectors(vectors, id_col, vector_col)
    ids = vectors.select(F.col(id_col).cast("long").alias("id")).dropna().distinct()
    component = F.coalesce("component_id", "id")
    return ids.join(
        find_link_components(_traverse_tree(points, threshold, cell_rows)), "id", "left"
    ).select(
        F.col("id").alias(id_col),
        # Exclude the self-link that the traversal counts for each vector.
        F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _traverse_tree(points: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Return the link records from all tree levels. Each node is identified by the id of its centre."""
    level, link_dfs = IterationCheckpoint(), []
    points = level.advance(points)
    root, max_size, dims = points.agg(
        F.min("id"), F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    root_cols = {
        "node": F.lit(root).cast("long"),
        "size": F.lit(max_size).cast("long"),
        "stalled": F.lit(False),
    }
    points = points.withColumns(root_cols)
    candidate_pairs = create_literal_df(
        points.sparkSession, [(root, root)], "a long, b long"
    )
    while max_size > cell_rows:
        points, nodes = _split(points, level, dims, cell_rows)
        pairs = materialize(
            _expand_child_pairs(candidate_pairs, nodes, chord_distance(threshold))
        )
        candidate_pairs = pairs.filter(~F.col("linked")).select("a", "b")
        linked_pairs = pairs.filter("linked")
        if not linked_pairs.isEmpty():
            link_dfs.append(
                materialize(_link_fully_matched_nodes(linked_pairs, points))
            )
            nodes = materialize(
                nodes.join(_explode_pair_nodes(candidate_pairs), "node", "left_semi")
            )
        points = join_summary(points, nodes.select("node", "size", "stalled"), "node")
        max_size = nodes.agg(F.max("size")).first()[0] or 0
    trees = points.groupBy("node").applyInArrow(
        lambda cell: _build_cell_tree(cell, dims), "node long, cell binary"
    )
    cells = level.advance(trees)
    cells_per_band = max(_BAND_COMPONENTS // (cell_rows * dims), 1)
    return reduce(
        DataFrame.unionByName,
        link_dfs + _compare_cells(cells, candidate_pairs, cells_per_band, threshold),
    )


def _split(
    points: DataFrame, level: IterationCheckpoint, dims: int, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes and return the next level's points and nodes. Other nodes become their own only child."""
    size = F.col("size")
    is_candidate = (size > cell_rows) & (
        F.pmod(F.xxhash64("id", size), size) < _CENTRE_CANDIDATES
    )
    centres = materialize(
        points.filter(is_candidate | (F.col("id") == F.col("node")))
        .groupBy("node")
        .applyInArrow(
            lambda candidates: _choose_centres(candidates, dims, cell_rows),
            "parent long, size long, node long, centre array<double>",
        )
    )
    # Salt each node into parts so that any node size can be handled, and replicate its centres to every part.
    n_parts = F.ceil(size / cell_rows)
    salted_points = points.withColumn(
        "part", F.pmod(F.xxhash64("id"), n_parts)
    ).withColumnRenamed("node", "parent")
    replicated_centres = centres.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1))
    )
    assigned = level.advance(
        salted_points.groupBy("parent", "part")
        .cogroup(replicated_centres.groupBy("parent", "part"))
        .applyInArrow(
            lambda part, part_centres: _assign_to_centres(part, part_centres, dims),
            f"id long, vector {points.schema['vector'].dataType.simpleString()}, node long, distance double",
        )
    )
    node_stats = assigned.groupBy("node").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    nodes = node_stats.join(centres.withColumnRenamed("size", "parent_size"), "node")
    return assigned.drop("distance"), materialize(
        nodes.withColumn("stalled", 2 * size > F.col("parent_size"))
    )


def _choose_centres(candidates: pa.Table, dims: int, cell_rows: int) -> pa.Table:
    """Select child centres by farthest-point sampling, starting from the node's own centre."""
    candidates = candidates.sort_by("id")
    node = candidates["node"][0].as_py()
    size = candidates["size"][0].as_py()
    ids = candidates["id"].to_numpy()
    points = to_unit_vectors(candidates["vector"], dims)
    selected = [int(np.searchsorted(ids, node))]
    max_similarity = np.full(len(ids), -1.0)
    while len(selected) < min(_FANOUT, len(ids), 2 * size / cell_rows):
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        max_similarity[selected] = np.inf
        selected.append(int(max_similarity.argmin()))
    ones = np.ones(len(selected), np.int64)
    centres = to_list_array(points[selected].ravel(), ones * dims)
    return pa.table(
        {
            "parent": ones * node,
            "size": ones * size,
            "node": ids[selected],
            "centre": centres,
        }
    )


def _assign_to_centres(part: pa.Table, centres: pa.Table, dims: int) -> pa.Table:
    """Assign each point to its nearest centre, breaking ties by hash. In a stalled node, assign by hash alone."""
    centres = centres.sort_by("node")
    ids = part["id"].to_numpy()
    nodes = centres["node"].to_numpy()
    points = to_unit_vectors(part["vector"], dims)
    centre_vectors = to_matrix(centres["centre"], dims)
    # Salt the hash with the node size, or a centre would be assigned the same points again at the next level.
    hashes = splitmix64(
        splitmix64((ids + part["size"].to_numpy()).view(np.uint64))[:, None]
        + nodes.view(np.uint64)
    )
    scores = (
        hashes
        if part["stalled"][0].as_py()
        else points @ centre_vectors.T + hashes / 2.0**64 * MARGIN**2
    )
    centre_index = lookup_positions(nodes, ids)
    child = np.where(centre_index >= 0, centre_index, scores.argmax(axis=1))
    distance = np.linalg.norm(points - centre_vectors[child], axis=1)
    return pa.table(
        {
            "id": ids,
            "vector": part["vector"],
            "node": nodes[child],
            "distance": distance,
        }
    )


def _expand_child_pairs(
    candidate_pairs: DataFrame, nodes: DataFrame, reach: float
) -> DataFrame:
    """Return child pairs with bounding balls within distance ``reach``, flagged ``linked`` if all points match."""
    child = F.struct("node", "centre", "radius", "size")
    x, y = F.col("x"), F.col("y")
    squared_diffs = F.zip_with(x.centre, y.centre, lambda p, q: (p - q) * (p - q))
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, term: acc + term)
    )
    radii = x.radius + y.radius
    return (
        candidate_pairs.join(
            nodes.select(F.col("parent").alias("a"), child.alias("x")), "a"
        )
        .join(nodes.select(F.col("parent").alias("b"), child.alias("y")), "b")
        .filter(
            ((F.col("a") != F.col("b")) | (x.node <= y.node))
            & (distance - radii < reach + MARGIN)
        )
        .select(
            x.node.alias("a"),
            y.node.alias("b"),
            x.size.alias("size_a"),
            y.size.alias("size_b"),
            (distance + radii < reach - MARGIN).alias("linked"),
        )
    )


def _link_fully_matched_nodes(linked_pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Build link records for node pairs where every point in one node matches every point in the other."""
    forward = linked_pairs.select(
        F.col("a").alias("node"), F.col("size_b").alias("links")
    )
    backward = linked_pairs.filter("a != b").select(
        F.col("b").alias("node"), F.col("size_a").alias("links")
    )
    link_counts = (
        forward.unionByName(backward).groupBy("node").agg(F.sum("links").alias("links"))
    )
    members = join_summary(
        points.select("id", "node"), link_counts, "node"
    ).withColumnRenamed("node", "peer")
    return members.unionByName(
        linked_pairs.selectExpr("a AS id", "0L AS links", "b AS peer")
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "*", F.explode(F.array_distinct(F.array("a", "b"))).alias("node")
    )


def _compare_cells(
    cells: DataFrame, candidate_pairs: DataFrame, cells_per_band: int, threshold: float
) -> list[DataFrame]:
    """Compare candidate cell pairs, replicating each cell once per tile that needs it.

    Tiles are processed in waves, and each wave's shuffle data is released before the next starts.
    """
    n_cells = max(cells.count(), 1)
    bands = (
        F.pmod(F.xxhash64(side), F.lit(math.ceil(n_cells / cells_per_band)))
        for side in ("a", "b")
    )
    pair_nodes = _explode_pair_nodes(
        candidate_pairs.withColumn("tile", F.xxhash64(F.sort_array(F.array(*bands))))
    )
    partners = F.collect_list(F.when(F.col("node") == F.col("a"), F.col("b"))).alias(
        "partners"
    )
    replicas = materialize(pair_nodes.groupBy("tile", "node").agg(partners))
    n_waves = max(math.ceil(replicas.count() / n_cells / _COPIES_PER_WAVE), 1)

    def process_wave(wave: int) -> DataFrame:
        tiles = in_groups(
            replicas.filter(F.pmod("tile", F.lit(n_waves)) == wave).join(cells, "node"),
            n_cells,
            "tile",
        )
        return materialize(
            tiles.applyInArrow(lambda tile: _link_tile(tile, threshold), LINK_SCHEMA)
        )

    return [process_wave(wave) for wave in range(n_waves)]


def _build_cell_tree(cell: pa.Table, dims: int) -> pa.Table:
    cell = cell.sort_by("id")
    raw_vectors = to_matrix(cell["vector"], dims)
    tree, order = build_tree(normalize_with_norms(raw_vectors)[0])
    payload = pickle.dumps(
        (cell["id"].to_numpy()[order], raw_vectors[order], tuple(tree))
    )
    return pa.table({"node": cell["node"][:1], "cell": [payload]})


class _Cell:
    """A deserialized cell and the per-node link counts accumulated during one traversal."""

    def __init__(self, payload: bytes):
        self.ids, raw_vectors, tree = pickle.loads(payload)
        self.points = normalize_with_norms(raw_vectors)[0]
        self.tree = CoverTree(*tree)
        self.gains = np.zeros(len(self.tree.start), np.int64)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.ids[self.tree.start[nodes]]

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-point link counts and the edges connecting each linked node's points to its centre."""
        nodes = np.flatnonzero(self.gains)
        sizes = self.tree.size[nodes]
        members = ranges(self.tree.start[nodes], sizes)
        member_nodes = np.repeat(nodes, sizes)
        counts = np.bincount(members, self.gains[member_nodes], len(self.ids))
        return counts, np.stack([self.ids[members], self.centres(member_nodes)])


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    payloads = dict(zip(tile["node"].to_pylist(), tile["cell"]))
    pairs = (
        sorted({a, b})
        for a, partners in zip(payloads, tile["partners"].to_pylist())
        for b in partners
    )
    return pa.concat_tables(
        _link_cells([_Cell(payloads[node].as_py()) for node in pair], threshold)
        for pair in pairs
    )


def _link_cells(cells: list[_Cell], threshold: float) -> pa.Table:
    left, right = cells[0], cells[-1]
    edges, n_buffered = [], 0
    for a, b in find_linked_node_pairs(
        left.tree, left.points, right.tree, right.points, threshold
    ):
        np.add.at(left.gains, a, right.tree.size[b])
        if right is not left:
            np.add.at(right.gains, b, left.tree.size[a])
        edges.append(np.stack([left.centres(a), right.centres(b)]))
        if (n_buffered := n_buffered + len(a)) > EDGES_PER_CHUNK:
            edges = [np.stack(compute_star_edges(np.hstack(edges)))]
            n_buffered = 0
    counts, member_edges = zip(*(cell.settle() for cell in cells))
    return build_link_table(
        np.concatenate([cell.ids for cell in cells]),
        np.hstack(counts),
        np.hstack([*edges, *member_edges]),
    )
