"""Tests for the cover tree and near-duplicate clustering against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from lapwise.llm import embedding_dedup
from lapwise.llm.cover_tree import build_tree, find_linked_node_pairs
from lapwise.llm.embedding_dedup import near_duplicates
from lapwise.llm.vectors import normalize_with_norms
from tests.llm.corpus import VECTOR_SCHEMA, reference_components, make_df
from tests.support import rows_of


def generate_embeddings(dims: int, seed: int) -> np.ndarray:
    """Generate random points, scaled duplicates, clusters about as wide as the threshold, and a chain along an arc."""
    rng = np.random.default_rng(seed)
    centres = normalize_with_norms(rng.normal(size=(4, dims)))[0]
    clusters = [
        rng.normal(centre, width / dims**0.5, (40, dims))
        for centre, width in zip(centres, (0.02, 0.25))
    ]
    angles = np.arange(8)[:, None] * 0.3
    arc = np.cos(angles) * np.eye(dims)[0] + np.sin(angles) * np.eye(dims)[1]
    duplicates = centres[3] * rng.choice([0.5, 1, 4], (110, 1))
    return rng.permutation(
        np.vstack([rng.normal(size=(120, dims)), *clusters, arc, duplicates])
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("dims", "threshold"), [(2, 0.999), (3, 0.95), (8, 0.95), (64, 0.95), (8, 0.2)]
)
def test_traversal_reports_each_linked_pair_exactly_once(dims, threshold):
    trees_and_points = []
    for half in np.array_split(
        normalize_with_norms(generate_embeddings(dims, 1))[0], 2
    ):
        tree, order = build_tree(half)
        trees_and_points += [tree, half[order]]
    left, left_points, right, right_points = trees_and_points
    pair_counts = np.zeros((len(left_points), len(right_points)), int)
    for nodes in find_linked_node_pairs(*trees_and_points, threshold):
        for a, b in zip(*nodes):
            pair_counts[
                left.start[a] : left.start[a] + left.size[a],
                right.start[b] : right.start[b] + right.size[b],
            ] += 1
    assert (pair_counts == (left_points @ right_points.T >= threshold)).all()


def test_tree_levels_are_nested_and_radii_halve():
    points = normalize_with_norms(generate_embeddings(3, 2))[0]
    tree, order = build_tree(points)
    for node in np.flatnonzero((tree.size > 8) & (tree.radius > 1e-6)):
        members = points[order][tree.start[node] :][: tree.size[node]]
        children = tree.children(np.array([node]))
        assert np.linalg.norm(members - members[0], axis=1).max() == tree.radius[node]
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-12


@pytest.mark.parametrize(("dims", "cell_rows"), [(3, 30), (32, 8192)])
def test_components_and_link_counts_match_brute_force(cluster_spark, dims, cell_rows):
    vectors = generate_embeddings(dims, 3)
    unit_vectors = normalize_with_norms(vectors)[0]
    neighbours = {
        i - 50: (np.flatnonzero(row) - 50).tolist()
        for i, row in enumerate(unit_vectors @ unit_vectors.T >= 0.95)
    }
    roots = reference_components(neighbours)
    result_df = near_duplicates(
        make_df(cluster_spark, zip(neighbours, vectors.tolist()), VECTOR_SCHEMA),
        cell_rows=cell_rows,
    )
    assert rows_of(result_df) == [
        (i, len(linked_ids) - 1, roots[i], roots[i] == i)
        for i, linked_ids in neighbours.items()
    ]


@pytest.mark.parametrize(("loose", "cell_rows"), [(0, 8192), (3000, 1500)])
def test_split_depth_is_logarithmic_for_large_near_duplicate_cluster(
    spark, monkeypatch, loose, cell_rows
):
    rng = np.random.default_rng(0)
    original = normalize_with_norms(rng.normal(size=(1, 64)))[0]
    noisy_copies = rng.normal(original, 0.025, (12_000, 64))
    unrelated = rng.normal(size=(loose, 64))
    vectors = np.vstack([original, noisy_copies, unrelated]).astype(np.float32)
    original_split = embedding_dedup._split
    level_budget = iter(range(2 * math.ceil(math.log2(len(vectors) / cell_rows))))
    monkeypatch.setattr(
        embedding_dedup,
        "_split",
        lambda *args: (next(level_budget), original_split(*args))[1],
    )
    result_df = near_duplicates(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), cell_rows=cell_rows
    )

    unit_vectors = normalize_with_norms(vectors)[0]
    link_counts = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.95).sum(axis=1) - 1
            for batch in np.array_split(unit_vectors, 20)
        ]
    )
    assert (
        link_counts[0] == len(noisy_copies)
        and not link_counts[len(noisy_copies) + 1 :].any()
    )
    assert rows_of(result_df.drop("kept")) == [
        (vec_id, count, 0 if count else vec_id)
        for vec_id, count in enumerate(link_counts)
    ]


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 20, so its cosine similarity to the first is exactly 19 / 20.
    rows = [
        (1, [1.0]),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (3, [19.0, -6.0, -1.0, -1.0, -1.0001]),
    ]
    assert rows_of(
        near_duplicates(make_df(spark, rows, VECTOR_SCHEMA)), "vec_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38]),
        (22, [1e-45, 0.0, 0.0]),
        (23, [-1.0]),
        (None, [1.0]),
    ]
    assert rows_of(
        near_duplicates(
            make_df(spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA)
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False), (23, 0, 23, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_df(spark, [], VECTOR_SCHEMA)).count() == 0
