"""Compare the scaling primitives with brute-force results, using groups that span several partitions."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx

from lapwise.dataset import TimingData
from lapwise.keys import earlier, whole
from lapwise.operators import results, teammates
from lapwise.scaling import running
from lapwise.scaling.bootstrap import bootstrap_means
from lapwise.scaling.components import connected_components
from lapwise.scaling.inversions import count_inversions
from lapwise.scaling.joins import build_race_filter, resolve_race_scope
from lapwise.scaling.neighbours import find_earlier_neighbours
from lapwise.scaling.quantiles import aggregate_with_quantiles
from lapwise.sources.constants import create_literal_df
from tests.support import assert_tables_equal, run_reference_query, rows_of


@pytest.fixture(scope="module")
def skewed(cluster_spark):
    """Return a skewed DataFrame with a hot key, a null key, and duplicate, null and extreme values."""
    rng = np.random.default_rng(1)
    values = [
        *rng.normal(90, 1e-3, 300),
        *rng.normal(0, 1, 200).round(1),
        *[7.0] * 90,
        -1e30,
        1e30,
        0.0,
        None,
    ]
    groups = rng.choice(["hot"] * 7 + ["a", "b", None], len(values))
    rows = [
        (i, group, value) for i, (group, value) in enumerate(zip(groups, values))
    ] + [(-1, "single", 1.5)]
    return create_literal_df(
        cluster_spark, rows, "id long, name string, value double"
    ).repartition(3)


def test_window_aggregates_match_native_window_functions(skewed):
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy("name").orderBy(*order_by)
    actual_df = running.add_window_aggregates(
        skewed,
        ["name"],
        order_by,
        before={
            "rows": running.count(),
            "low": running.lowest("id"),
            "high": running.max_aggregate("id"),
        },
        overall={"ids": running.total("id"), "least": running.lowest("value")},
    )
    expected_df = skewed.withColumns(
        {
            "rows": F.count("*").over(earlier(window)),
            "low": F.min("id").over(earlier(window)),
            "high": F.max("id").over(earlier(window)),
            "ids": F.sum("id").over(whole(window)),
            "least": F.min("value").over(whole(window)),
        }
    )
    assert_tables_equal(actual_df, expected_df)


def test_rank_counts_values_lower_by_more_than_tolerance(skewed):
    ranked = running.rank_with_tolerance(
        skewed.dropna(subset="value"), ["name"], "id", "value", "rank", 1e-4
    ).collect()
    for row in ranked:
        values = [other.value for other in ranked if other.name == row.name]
        assert (row["rank"], row.best) == (
            1 + sum(row.value - value > 1e-4 for value in values),
            min(values),
        )


def test_quantiles_match_native_percentile(skewed):
    quantiles = {f"q{i}": ("value", p) for i, p in enumerate([0, 0.1, 0.5, 0.9, 1])} | {
        "middle_id": ("id", 0.5)
    }
    expected_df = skewed.groupBy("name").agg(
        *(F.percentile(*spec).alias(name) for name, spec in quantiles.items())
    )
    actual_df = aggregate_with_quantiles(
        skewed, ["name"], [F.count("*").alias("rows")], quantiles
    )
    assert_tables_equal(actual_df.drop("rows"), expected_df, tolerance=1e-12)


def test_inversion_counts_match_brute_force(cluster_spark):
    rng = np.random.default_rng(2)
    cases = {
        "ordinary": (np.arange(1, 21), rng.permutation(20) + 1),
        "shuffled": (np.arange(700), rng.permutation(700)),
        "reversed": (np.arange(-130, 130), np.arange(260)[::-1]),
        "jostling": (
            np.arange(900),
            np.argsort(np.argsort(np.arange(900) + rng.normal(0, 9, 900))),
        ),
        "far apart": (
            rng.integers(-(2**63), 2**63, 50),
            rng.integers(-(2**63), 2**63, 50),
        ),
    }
    rows = [
        (name, *pair)
        for name, (old, new) in cases.items()
        for pair in zip(old.tolist(), new.tolist())
    ]
    positions_df = create_literal_df(
        cluster_spark, rows, "name string, old long, new long"
    )
    partial_counts_df = count_inversions(positions_df, ["name"], "old", "new")
    assert rows_of(
        partial_counts_df.groupBy("name", "old").sum("passed", "passed_by")
    ) == sorted(
        (
            name,
            old_pos,
            ((old < old_pos) & (new > new_pos)).sum(),
            ((old > old_pos) & (new < new_pos)).sum(),
        )
        for name, (old, new) in cases.items()
        for old_pos, new_pos in zip(old, new)
    )


def test_connected_components_resolve_long_chains_across_tasks(cluster_spark):
    nodes = (np.random.default_rng(3).permutation(150) - 20).tolist()
    chains = [nodes[:120], nodes[120:148], nodes[148:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    labels_df = connected_components(
        create_literal_df(cluster_spark, edges, "a long, b long"),
        "a",
        "b",
        edges_per_chunk=8,
    )
    assert rows_of(labels_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_nearest_neighbours_are_exact_across_leaves(cluster_spark):
    rng = np.random.default_rng(4)
    seasons = rng.integers(0, 4, 500)
    point_sets = {
        "mixed": rng.normal(0, [1, 3], (500, 2)),
        "drifting": rng.normal(0, 1, (500, 2)) + 20 * seasons[:, None],
        "identical": np.ones((200, 2)),
        "heavy tails": rng.standard_cauchy((300, 2)).round(),
        "tiny": rng.normal(0, 1, (3, 2)),
    }
    rows = [
        (name, i, int(seasons[i]), *point)
        for name, points in point_sets.items()
        for i, point in enumerate(points.tolist())
    ]
    points_df = create_literal_df(
        cluster_spark, rows, "name string, id long, season long, x double, y double"
    )
    neighbours = find_earlier_neighbours(
        points_df,
        ["name"],
        ["name", "id"],
        "season",
        [F.col("x"), F.col("y")],
        3,
        12,
        7,
    ).collect()

    for key, match, _, distance in neighbours:
        assert key.name == match.name and seasons[match.id] < seasons[key.id]
        assert distance == approx(
            math.dist(point_sets[key.name][key.id], point_sets[key.name][match.id])
        )
    assert len({(row.key, row.match) for row in neighbours}) == len(neighbours)
    assert {(*row.key, row.match_no): row.distance for row in neighbours} == approx(
        {
            (name, i, rank): distance
            for name, points in point_sets.items()
            for i, point in enumerate(points)
            for rank, distance in enumerate(
                np.sort(
                    np.hypot(*(points[seasons[: len(points)] < seasons[i]] - point).T)
                )[:3],
                1,
            )
        }
    )


def test_bootstrap_blocks_sum_to_one_multinomial_draw(spark, cluster_spark):
    """Cluster totals are powers of ten, so each digit of a replicate's sum is one cluster's draw count."""

    def sample_encoded_counts(session) -> list[str]:
        clusters_df = create_literal_df(
            session,
            [("A3", i, 10.0**i, 1) for i in range(7)],
            "name string, race long, total double, size long",
        )
        means_df = bootstrap_means(
            clusters_df, ["name"], "race", replicates=3000, seed=5, block_size=2
        )
        return [
            f"{row.mean * 7:07.0f}" for row in means_df.orderBy("replicate").collect()
        ]

    encoded_counts = sample_encoded_counts(cluster_spark)
    counts = np.array([list(map(int, digits)) for digits in encoded_counts])
    assert set(counts.sum(axis=1)) == {7}
    assert counts.mean(axis=0) == approx(1, abs=0.06)
    assert np.cov(counts.T) == approx(np.eye(7) - 1 / 7, abs=0.08)
    assert sample_encoded_counts(spark) == encoded_counts


@pytest.mark.parametrize("max_listed", [1, 10])
def test_race_filter_returns_same_rows_with_in_list_or_join(spark, max_listed):
    df = create_literal_df(
        spark, [(i, i % 4) for i in range(8)], "id long, race_id long"
    )
    races_df = create_literal_df(spark, [(1,), (1,), (3,), (None,)], "race_id long")
    assert rows_of(df.transform(build_race_filter(races_df, max_listed))) == [
        (1, 1),
        (3, 3),
        (5, 1),
        (7, 3),
    ]


@pytest.mark.parametrize("max_listed", [1, 2, 10])
def test_race_scope_filters_race_keyed_tables_with_in_list_or_join(
    spark, odd_folder, max_listed
):
    data = TimingData(spark, odd_folder)
    scope = resolve_race_scope(
        create_literal_df(spark, [(2,), (5,), (2,), (None,)], "race_id long"),
        max_listed,
    )
    scoped_data = data.within(scope, "races", "starterfields", "drivers")
    assert (
        rows_of(scope.ids) == [(2,), (5,)] and scoped_data["drivers"] is data["drivers"]
    )
    assert_tables_equal(scoped_data["races"], data["races"].where("id IN (2, 5)"))
    assert_tables_equal(
        scoped_data["starterfields"], data["starterfields"].where("race_id IN (2, 5)")
    )


def test_teammate_networks_match_reference_for_oversized_lineups(spark, odd_folder):
    starters_df = TimingData(spark, odd_folder)["starterfields"]
    assert_tables_equal(
        teammates.find_teammate_networks(starters_df, max_ordinary=3),
        run_reference_query(odd_folder, "teammate_networks"),
    )


def test_teammates_are_deduplicated_across_oversized_and_regular_lineups(cluster_spark):
    lineups = [
        [1, 2, 3, 4],
        [3, 4, 5, 6],
        [4, 6, 7],
        [10, 11, 12],
        [1, 2],
        [1, 3],
        [1, 5],
        [7, 8],
        [8, 9],
    ]
    rows = [
        (race_id, "team", driver_id)
        for race_id, driver_ids in enumerate(lineups)
        for driver_id in driver_ids
    ]
    starters_df = create_literal_df(
        cluster_spark, rows, "race_id long, team string, driver_id long"
    )
    teammate_counts = dict(
        rows_of(
            teammates.find_teammate_networks(starters_df, max_ordinary=2),
            "driver_id",
            "teammates",
        )
    )
    assert teammate_counts == {
        1: 4,
        2: 3,
        3: 5,
        4: 6,
        5: 4,
        6: 4,
        7: 3,
        8: 2,
        9: 1,
        10: 2,
        11: 2,
        12: 2,
    }


def test_tiled_lineups_produce_each_pair_once(cluster_spark, odd_folder):
    starters_df = TimingData(cluster_spark, odd_folder)["starterfields"]
    pairs = rows_of(
        teammates.build_teammate_pairs(starters_df, tile=2),
        "race_id",
        "team",
        "a.driver_id",
        "b.driver_id",
    )
    lineup_sizes = (
        pd.read_parquet(f"{odd_folder}/starterfields.parquet")
        .groupby(["race_id", "team"])
        .size()
    )
    assert len(set(pairs)) == len(pairs)
    assert Counter(pair[:2] for pair in pairs) == {
        key: math.comb(n, 2) for key, n in lineup_sizes.items() if n > 1
    }


def test_driver_form_matches_reference_across_block_boundaries(spark, odd_folder):
    data = TimingData(spark, odd_folder)
    assert_tables_equal(
        results.driver_form(data.racing_pace, data["races"], block=2),
        run_reference_query(odd_folder, "driver_form"),
    )
