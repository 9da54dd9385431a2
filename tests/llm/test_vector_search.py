"""Tests for approximate nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pytest import approx

from lapwise.llm import vector_search
from lapwise.llm.vector_search import AdaptiveScan, nearest_neighbours
from lapwise.llm.vectors import normalize_with_norms
from tests.llm.corpus import VECTOR_SCHEMA, make_df
from tests.support import rows_of


def test_adaptive_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(0)
    queries, candidates = (
        normalize_with_norms(rng.normal(size=(count, 128)))[0] for count in (100, 2000)
    )
    distances = 2 - 2 * queries @ candidates.T
    thresholds = np.broadcast_to(np.sort(distances)[:, 9:10], distances.shape)
    scan = AdaptiveScan(128, 32, significance=0.005)
    blocks = scan.blocks(queries), scan.blocks(candidates)
    unpruned_after_three_blocks, _ = scan.survivors(
        blocks[0][:3], blocks[1][:3], thresholds
    )
    unpruned = scan.survivors(*blocks, thresholds)
    assert len(unpruned_after_three_blocks) < 0.3 * distances.size
    assert (distances[unpruned] <= thresholds[unpruned] + 1e-3).all() and (
        distances[unpruned] <= thresholds[unpruned]
    ).sum() >= 985


@pytest.mark.parametrize("shape", ["even", "crowded"])
def test_recall_is_high_and_scores_are_exact(cluster_spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 48))
    if shape == "crowded":
        vectors[:500] = vectors[0] + 0.01 * vectors[:500]
        vectors *= rng.lognormal(0, 0.5, (1500, 1))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = make_df(cluster_spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 3 = 0"),
        10,
        sample_rows=600,
        shard_rows=200,
    )
    actual = actual.orderBy("query_id", "rank").toPandas()

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 3)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert actual["rank"].tolist() == list(range(1, 11)) * 500
    assert actual.score.to_numpy() == approx(
        scores[actual.query_id, actual.vec_id], rel=1e-12
    )
    assert (np.diff(actual.score.to_numpy().reshape(-1, 10)) <= 0).all()
    assert len(ground_truth & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        ground_truth
    )


def test_duplicate_vectors_are_scanned_once_but_returned_per_id(
    cluster_spark, monkeypatch
):
    def record_scan_counts(index, queries, *args):
        scan_counts.extend([index.rows.count(), queries.count()])
        return original_search(index, queries, *args)

    original_search = vector_search.search
    scan_counts = []
    rng = np.random.default_rng(2)
    monkeypatch.setattr(vector_search, "search", record_scan_counts)
    monkeypatch.setattr(vector_search, "_NUMBERS_PER_QUERY_BLOCK", 200)
    unique_vectors = np.unique(rng.integers(1, 9, (30, 4)), axis=0).astype(float)
    vectors = rng.permutation(
        np.vstack(
            [
                unique_vectors,
                unique_vectors[:9],
                unique_vectors[-1:].repeat(200, axis=0),
            ]
        )
    )
    vectors_df = make_df(cluster_spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(vectors_df, vectors_df, 5, recall=1)

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert rows_of(neighbours_df) == [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
    assert scan_counts == [len(unique_vectors)] * 2


def test_large_k_returns_all_valid_candidates_with_ties_broken_by_id(spark):
    valid_vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 7.0]),
        (None, [9.0, 0.0]),
    ]
    invalid_vectors = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], 10
    )
    vectors_df = make_df(spark, [*valid_vectors, *invalid_vectors], VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert rows_of(neighbours_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0, 2.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df, 5).count()
        == nearest_neighbours(single_row_df, empty_df, 5).count()
        == 0
    )
