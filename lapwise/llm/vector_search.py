"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension sampling.

Vectors are assigned to inverted lists by nearest centroid, and each query probes its nearest lists. Distances within
a list are computed incrementally. Following Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search"
(2023), the same random rotation is applied to all unit vectors, so any block of dimensions contributes a predictable
fraction of the distance. After each block, a hypothesis test prunes candidates that are already too far away to enter
the query's current top k.

Vectors and queries are deduplicated, so each distinct value is indexed or searched only once.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    run_bounds,
    iter_run_slices,
    start_offsets,
)
from lapwise.llm.frames import long_array_literal, task_count
from lapwise.llm.vectors import (
    to_unit_vectors,
    to_matrix,
    normalize_with_norms,
    select_valid_vectors,
)
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
)

_log = logging.getLogger(__name__)

_HIT_SCHEMA = "query_id long, id long, score double"
# Queries and candidates are compared in tiles of at most this many rows per side.
_TILE_SIZE = 256
# Memory budget per query block: the number of vector components and hit values a task holds at once.
_NUMBERS_PER_QUERY_BLOCK = 1 << 22
_KMEANS_ITERATIONS = 10
_SAMPLE_ROWS_PER_LIST = 8
# Exceeds the rounding error of a squared distance between unit vectors in single precision.
_ROUNDING_TOLERANCE = 1e-4


class InvertedLists(NamedTuple):
    """The centroid and vector count of each inverted list."""

    centroids: np.ndarray
    sizes: np.ndarray

    @property
    def dims(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return self.centroids.shape[1]

    def by_nearness(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return all list ids for each vector, ordered from the nearest centroid to the farthest."""
        return np.argsort(
            -to_unit_vectors(vectors, self.dims) @ self.centroids.T,
            axis=1,
            kind="stable",
        )

    def probed(self, vectors: pa.Array, probes: int, min_rows: int) -> np.ndarray:
        """Return a bitmask per vector of its ``probes`` nearest lists, plus any needed to cover ``min_rows`` rows."""
        nearest = self.by_nearness(vectors)
        sizes = self.sizes[nearest]
        is_probed = np.empty(nearest.shape, bool)
        is_needed = (np.arange(nearest.shape[1]) < probes) | (
            np.cumsum(sizes, axis=1) - sizes < min_rows
        )
        np.put_along_axis(is_probed, nearest, is_needed, axis=1)
        return np.packbits(is_probed, axis=1, bitorder="little")


class VectorIndex(NamedTuple):
    """An IVF index: a table of ``id``, ``vector`` and ``list``, plus the inverted list metadata.

    Rows are ordered by list and split into evenly sized files to limit skew: small lists share a task, and large
    lists span several.
    """

    rows: DataFrame
    lists: InvertedLists


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.95,
    trial_queries: int = 256,
    **index_options,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding the query's own id.

    Each row has ``query_id``, a 1-based ``rank``, the vector's id, and ``score``, the exact inner product in double
    precision. Ties go to the smaller id. Up to ``trial_queries`` queries are first run by brute force to find the
    number of probes that achieves the target ``recall``. ``index_options`` are passed to :func:`build_index`.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id and other columns are ignored. A query with fewer
    than ``k`` candidates returns all of them, and a query with none produces no rows.
    """
    distinct_vectors, vector_id_map = _deduplicate_vectors(
        select_valid_vectors(vectors, id_col, vector_col)
    )
    distinct_queries, query_id_map = _deduplicate_vectors(
        select_valid_vectors(queries, id_col, vector_col)
    )
    index = build_index(distinct_vectors, **index_options)
    probes = estimate_probes_for_recall(
        index, _sample_by_hash(distinct_queries, trial_queries), k, recall
    )
    _log.info(
        "probing %d of %d lists for a recall of %.2f",
        probes,
        len(index.lists.sizes),
        recall,
    )

    # Keep k + 1 hits because self-matches can only be removed once the original ids are restored.
    ranked_ids = vector_id_map.withColumn(
        "turn", F.row_number().over(Window.partitionBy("id").orderBy("copy_id"))
    )
    hits = search(index, distinct_queries, k + 1, probes).join(
        ranked_ids.filter(F.col("turn") <= k + 1), "id"
    )
    top_hits = _rank_top_k(
        hits.select("query_id", F.col("copy_id").alias("id"), "score"), k + 1
    )
    query_hits = join_summary(
        query_id_map.withColumnRenamed("id", "query_id"), top_hits, "query_id"
    )
    neighbours = query_hits.filter("copy_id != id").select(
        F.col("copy_id").alias("query_id"), "id", "score"
    )
    return _rank_top_k(neighbours, k).withColumnRenamed("id", id_col)


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, shard_rows: int = 8192
) -> VectorIndex:
    """Build an IVF index over ``id`` and ``vector``, fitting the centroids on at most ``sample_rows`` rows.

    The number of lists is the square root of the row count, capped at what the sample can support. There is roughly
    one file per ``shard_rows`` rows. The input is read several times, so it should be materialized.
    """
    row_count, dims = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = to_unit_vectors(_sample_by_hash(vectors, sample_rows)["vector"], dims)
    centroids = _spherical_kmeans(
        sample, min(math.isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST + 1)
    )

    @F.arrow_udf("long")
    def assign_nearest_list(batch: pa.Array) -> pa.Array:
        tiles = _iter_tiles(to_unit_vectors(batch, dims))
        return pa.array(
            np.concatenate([(tile @ centroids.T).argmax(axis=1) for tile in tiles])
        )

    checkpoint = IterationCheckpoint()
    rows = checkpoint.advance(vectors.withColumn("list", assign_nearest_list("vector")))
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in rows.groupBy("list").count().collect():
        sizes[list_id] = size
    start, size = (
        long_array_literal(values)[F.col("list")]
        for values in (start_offsets(sizes), sizes)
    )
    num_shards = task_count(
        vectors,
        max(
            row_count // shard_rows + 1,
            vectors.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    shard_id = F.floor(
        (start + F.pmod(F.xxhash64("id"), size)) / max(row_count, 1) * num_shards
    ).cast("int")
    partitioned = rows.repartitionById(num_shards, shard_id).sortWithinPartitions(
        "list", "id"
    )
    return VectorIndex(checkpoint.advance(partitioned), InvertedLists(centroids, sizes))


def find_exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact top ``k`` neighbours of a small query set by brute force, excluding self-matches."""
    dims = index.lists.dims
    query_ids = queries["id"].to_numpy()
    query_matrix = to_matrix(queries["vector"], dims).astype(np.float64)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(query_ids, k)
        for tile in (tile for batch in batches for tile in _iter_tiles(batch)):
            ids = tile["id"].to_numpy()
            scores = query_matrix @ to_matrix(tile["vector"], dims).T
            query_idx, row_idx = np.nonzero(
                (scores >= top_k.floor[:, None]) & (ids != query_ids[:, None])
            )
            top_k.offer(query_idx, ids[row_idx], scores[query_idx, row_idx])
        yield from top_k.hits().to_batches()

    return _rank_top_k(
        index.rows.select("id", "vector").mapInArrow(scan_partition, _HIT_SCHEMA), k
    )


def estimate_probes_for_recall(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach the target ``recall``, using a small sample of queries."""
    ground_truth = (
        F.broadcast(find_exact_neighbours(index, queries, k))
        .join(index.rows, "id")
        .select("query_id", "list")
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    queries = queries.sort_by("id")
    list_ranks = np.argsort(index.lists.by_nearness(queries["vector"]), axis=1)
    query_idx = np.searchsorted(
        queries["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        int(
            np.quantile(
                list_ranks[query_idx, ground_truth["list"].to_numpy()],
                recall,
                method="higher",
            )
        )
        + 1
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_dims: int = 32,
    significance: float = 0.005,
) -> DataFrame:
    """Search each query's ``probes`` nearest lists, probing more if they contain fewer than ``k`` vectors.

    Dimensions are scanned ``block_dims`` at a time. Each test prunes a true neighbour with probability at most
    ``significance``. The index is read once per block of queries. Each block is bounded in size and sent to every
    task, so only each task's top hits are shuffled, never the index.
    """
    lists = index.lists
    scan = AdaptiveScan(index.lists.dims, block_dims, significance)

    @F.arrow_udf("binary")
    def compute_probe_masks(vectors: pa.Array) -> pa.Array:
        masks = np.concatenate(
            [lists.probed(tile, probes, k) for tile in _iter_tiles(vectors)]
        )
        return to_binary_array(masks.ravel(), np.full(len(masks), masks.shape[1]))

    def search_block(block_id: int) -> DataFrame:
        query_table = (
            routed_queries.filter(F.col("block") == block_id).toArrow().sort_by("id")
        )
        return materialize(
            _rank_top_k(
                index.rows.mapInArrow(
                    lambda rows: _scan_inverted_lists(rows, query_table, scan, k),
                    _HIT_SCHEMA,
                ),
                k,
            )
        )

    num_blocks = queries.count() * (lists.dims + 2 * k) // _NUMBERS_PER_QUERY_BLOCK + 1
    routing_cols = {
        "probed": compute_probe_masks("vector"),
        "block": F.pmod(F.xxhash64("id"), F.lit(num_blocks)),
    }
    routed_queries = materialize(
        queries.withColumns(routing_cols).hint("rebalance", "block"), "block"
    )
    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


class AdaptiveScan:
    """Tests whether two unit vectors are within a distance threshold, reading as few dimensions as possible."""

    def __init__(self, dims: int, block_dims: int, significance: float):
        self.dims = dims
        self._rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dims, dims))
        )[0]
        self._cuts = list(range(block_dims, dims, block_dims))
        self._shares = [
            *(
                _squared_norm_ratio_bound(scanned_dims, dims, significance)
                for scanned_dims in self._cuts
            ),
            1.0,
        ]

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into one contiguous array per block of dimensions."""
        return [
            np.ascontiguousarray(block, np.float32)
            for block in np.hsplit(unit_vectors @ self._rotation, self._cuts)
        ]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (query, candidate) pairs that pass every squared-distance threshold test."""
        q, c = queries[0], candidates[0]
        partial_sq_dist = (
            (q * q).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * q @ c.T
        )
        i, j = np.nonzero(
            partial_sq_dist <= self._shares[0] * thresholds + _ROUNDING_TOLERANCE
        )
        partial_sq_dist = partial_sq_dist[i, j]
        thresholds = thresholds[i, j]
        for q, c, ratio_bound in zip(queries[1:], candidates[1:], self._shares[1:]):
            diff = q.take(i, axis=0) - c.take(j, axis=0)
            partial_sq_dist += np.einsum("ij,ij->i", diff, diff)
            mask = partial_sq_dist <= ratio_bound * thresholds + _ROUNDING_TOLERANCE
            i = i[mask]
            j = j[mask]
            partial_sq_dist = partial_sq_dist[mask]
            thresholds = thresholds[mask]
        return i, j


class _TopKCandidates:
    """Tracks the running top ``k`` candidates for each query within a task."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids, self._k = query_ids, k
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self._scores = np.full((len(query_ids), k), -np.inf)

    @property
    def floor(self) -> np.ndarray:
        """The minimum score needed to enter each query's top ``k``."""
        return self._scores[:, -1]

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = scores >= self.floor[query]
        updated_idx = np.unique(query[is_eligible])
        query = np.append(np.repeat(updated_idx, self._k), query[is_eligible])
        ids = np.append(self._ids[updated_idx], ids[is_eligible])
        scores = np.append(self._scores[updated_idx], scores[is_eligible])
        order = np.lexsort((ids, -scores, query))
        top_idx = order[run_bounds(query[order])[:-1, None] + np.arange(self._k)]
        self._ids[updated_idx], self._scores[updated_idx] = (
            ids[top_idx],
            scores[top_idx],
        )

    def hits(self) -> pa.Table:
        hit_idx = np.nonzero(self._scores > -np.inf)
        return pa.table(
            {
                "query_id": self._query_ids[hit_idx[0]],
                "id": self._ids[hit_idx],
                "score": self._scores[hit_idx],
            }
        )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors keyed by smallest ``id``, and a mapping from that to each original ``copy_id``."""
    checkpoint = IterationCheckpoint()
    hash_cols = {name: F.xxhash64(F.lit(name), "vector") for name in ("low", "high")}
    hashed = checkpoint.advance(vectors.withColumns(hash_cols))
    distinct_vectors = materialize(
        hashed.groupBy(*hash_cols, "vector").agg(F.min("id").alias("id"))
    )
    id_map = hashed.select(F.col("id").alias("copy_id"), *hash_cols)
    id_map = join_summary(
        id_map, distinct_vectors.drop("vector"), list(hash_cols)
    ).select("id", "copy_id")
    return distinct_vectors.select("id", "vector"), checkpoint.advance(id_map)


def _scan_inverted_lists(
    batches: Iterator[pa.RecordBatch], query_table: pa.Table, scan: AdaptiveScan, k: int
) -> Iterator[pa.RecordBatch]:
    query_matrix = to_matrix(query_table["vector"], scan.dims).astype(np.float64)
    unit_queries, query_norms = normalize_with_norms(query_matrix)
    query_blocks = scan.blocks(unit_queries)
    top_k = _TopKCandidates(query_table["id"].to_numpy(), k)
    probe_masks = flatten_binary_array(query_table["probed"], np.uint8)
    for batch in batches if len(query_table) else ():
        ids = batch["id"].to_numpy()
        list_ids = batch["list"].to_numpy()
        candidate_matrix = to_matrix(batch["vector"], scan.dims).astype(np.float64)
        unit_candidates, candidate_norms = normalize_with_norms(candidate_matrix)
        candidate_blocks = scan.blocks(unit_candidates)
        for list_slice in iter_run_slices(list_ids):
            byte, bit = divmod(list_ids[list_slice.start], 8)
            for query_idx in _iter_tiles(
                np.flatnonzero(
                    probe_masks.reshape(len(query_table), -1)[:, byte] >> bit & 1
                )
            ):
                query_tile_blocks = [block[query_idx] for block in query_blocks]
                for row_idx in _iter_tiles(
                    np.arange(list_slice.start, list_slice.stop)
                ):
                    # Convert each query's k-th best score to a squared-distance threshold between unit vectors.
                    thresholds = (
                        2
                        - 2
                        * (top_k.floor[query_idx] / query_norms[query_idx])[:, None]
                        / candidate_norms[row_idx]
                    )
                    i, j = scan.survivors(
                        query_tile_blocks,
                        [block[row_idx] for block in candidate_blocks],
                        thresholds,
                    )
                    # Sum left to right so that equal inner products tie exactly, regardless of row position.
                    top_k.offer(
                        query_idx[i],
                        ids[row_idx[j]],
                        np.cumsum(
                            query_matrix[query_idx[i]] * candidate_matrix[row_idx[j]],
                            axis=1,
                        )[:, -1],
                    )
    yield from top_k.hits().to_batches()


def _squared_norm_ratio_bound(
    scanned_dims: int, dims: int, significance: float
) -> float:
    """Return an upper bound on the fraction of a squared norm in ``scanned_dims`` randomly rotated dimensions.

    The bound is exceeded with probability ``significance``. The fraction follows a beta distribution with parameters
    ``scanned_dims / 2`` and ``(dims - scanned_dims) / 2``.
    """
    grid = (np.arange(10_000) + 0.5) / 10_000
    log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
        (dims - scanned_dims) / 2 - 1
    ) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        grid[np.searchsorted(cumulative_mass, (1 - significance) * cumulative_mass[-1])]
    )


def _spherical_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit-length centroids. Convergence is not required, as the probe count is tuned on the resulting lists."""
    centroids = sample[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-9
        for tile in _iter_tiles(sample):
            np.add.at(sums, (tile @ centroids.T).argmax(axis=1), tile)
        centroids = normalize_with_norms(sums)[0]
    return centroids


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample the rows with the lowest id hashes. A loose prefilter avoids every task sending ``max_rows`` rows."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63
    prefiltered = vectors.select("id", "vector").filter(
        normalized_hash * vectors.count() < 2 * max_rows + 100
    )
    return prefiltered.orderBy(normalized_hash, "id").limit(max_rows).toArrow()


def _iter_tiles(rows: np.ndarray | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _TILE_SIZE] for start in range(0, len(rows), _TILE_SIZE)
    )
