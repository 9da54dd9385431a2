"""Tests comparing model fits with dense solvers and approximations with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pytest import approx

from lapwise.dataset import TimingData
from lapwise.errors import ConvergenceError
from lapwise.models import anomalies, ratings, robust_fit, stint_types
from lapwise.queries import learned, racing
from lapwise.scaling.descent import minimise
from tests.support import (
    make_drive_laps,
    run_reference_query,
    rows_of,
    sample_folder,
    table,
    make_timing_data,
    write_dataset,
)

STINT_KEYS = ["race_id", "driver_id", "stint_no"]


def query_as_pandas(folder: str, query_name: str) -> pd.DataFrame:
    return run_reference_query(folder, query_name).to_pandas()


def reliable_stints(folder: str) -> pd.DataFrame:
    stint_metadata = query_as_pandas(folder, "stint_summary")[
        [*STINT_KEYS, "season", "location"]
    ]
    return (
        query_as_pandas(folder, "stint_models")
        .query("fit_laps >= 5")
        .merge(stint_metadata)
    )


def test_teammate_ratings_match_newtons_method(spark, odd_folder):
    entries = pd.read_parquet(f"{odd_folder}/starterfields.parquet").dropna(
        subset=["team", "resultposition"]
    )
    entries = entries[
        ["race_id", "team", "driver_id", "status", "resultposition"]
    ].astype({"resultposition": int})
    one_sided_results = [
        (race, "Red", 500 + position, "F", position)
        for race in range(100, 160)
        for position in (1, 2)
    ]
    entries = pd.concat(
        [entries, pd.DataFrame(one_sided_results, columns=entries.columns)]
    )
    actual = ratings.fit_teammate_ratings(
        table(spark, "starterfields", entries.to_dict("records"))
    ).toPandas()

    finishers = entries.query("status == 'F'")
    duels = finishers.merge(finishers, on=["race_id", "team"]).query(
        "resultposition_x < resultposition_y"
    )
    won, lost = (
        duels[[id_col]].to_numpy() == actual.driver_id.to_numpy()
        for id_col in ("driver_id_x", "driver_id_y")
    )
    design = won * 1.0 - lost
    coefs = np.zeros(len(actual))
    for _ in range(50):
        loss_prob = 1 / (1 + np.exp(design @ coefs))
        hessian = design.T @ (design * (loss_prob * (1 - loss_prob))[:, None]) + np.eye(
            len(coefs)
        )
        coefs -= np.linalg.solve(hessian, coefs - design.T @ loss_prob)

    assert actual.duels.sum() == 2 * len(duels)
    assert (actual.wins == won.sum(axis=0)).all() and (
        actual.duels == (won | lost).sum(axis=0)
    ).all()
    assert actual.strength.to_numpy() == approx(np.exp(coefs), rel=0.01)


def test_driver_effects_match_dense_ridge_regression(spark, odd_folder):
    effects = learned.driver_race_effects(spark, odd_folder).toPandas()
    pace = query_as_pandas(odd_folder, "racing_pace")
    driver_dummies = pace.driver_id.to_numpy()[:, None] == effects.driver_id.to_numpy()
    design = np.hstack([driver_dummies, pd.get_dummies(pace.race_id)]) * 1.0
    penalty = np.diag(np.arange(design.shape[1]) < len(effects))
    coefs = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(pace.median_lap_s)
    )
    assert (
        effects.races.sum() == len(pace)
        and (effects.races == driver_dummies.sum(axis=0)).all()
    )
    assert effects.pace_factor.to_numpy() == approx(
        np.exp(coefs[: len(effects)]), rel=5e-4
    )


def test_minimise_raises_when_not_converged(spark):
    def compute_gradients(params_df):
        return params_df.select(
            "id", F.lit(1.0).alias("slope"), F.lit(9.0).alias("curvature")
        )

    with pytest.raises(ConvergenceError):
        minimise(spark.range(2), compute_gradients, tolerance=1e-9, max_steps=1)


def test_clustering_and_robust_fit_raise_when_not_converged(spark, odd_folder):
    data = TimingData(spark, odd_folder)
    with pytest.raises(ConvergenceError):
        stint_types.cluster_stints(data.reliable_stints, max_steps=1)
    with pytest.raises(PythonException, match="ConvergenceError"):
        robust_fit.fit_robust_stint_models(data.stint_laps, max_steps=1).collect()


def test_robust_fit_minimises_huber_loss(spark, odd_folder):
    def huber_loss(residuals: np.ndarray) -> np.ndarray:
        abs_residuals = np.abs(residuals)
        return np.where(
            abs_residuals <= 0.5, abs_residuals**2 / 2, 0.5 * (abs_residuals - 0.25)
        ).sum(axis=-1)

    def find_min_loss(x: np.ndarray, y: np.ndarray) -> float:
        """Return the lowest Huber loss found by a coarse-to-fine grid search over intercept and slope."""
        offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 15)] * 2), axis=-1).reshape(
            -1, 2
        )
        best_coefs = np.array([np.median(y), 0.0])
        for width in 100 * 0.7 ** np.arange(50):
            candidates = best_coefs + width * offsets
            losses = huber_loss(
                y - candidates[:, :1] - candidates[:, 1:] * (x - x.mean()) / x.std()
            )
            best_coefs = candidates[losses.argmin()]
        return losses.min()

    fits = learned.robust_stint_fit(spark, odd_folder).toPandas().set_index(STINT_KEYS)
    non_pit_laps = query_as_pandas(odd_folder, "stint_laps").query("not is_pit")
    stints = {
        key: laps for key, laps in non_pit_laps.groupby(STINT_KEYS) if len(laps) >= 5
    }
    assert sorted(fits.index) == sorted(stints)
    for key, laps in stints.items():
        x, y, fit = laps.stint_lap.to_numpy(), laps.lap_time_s.to_numpy(), fits.loc[key]
        assert (fit.fit_laps, fit.loss) == approx(
            (len(x), huber_loss(y - fit.base_pace - fit.deg_rate * x))
        )
        assert fit.loss <= find_min_loss(x, y) * 1.001 + 1e-6


def test_degradation_intervals_match_race_level_bootstrap(spark, odd_folder):
    intervals = (
        learned.degradation_intervals(spark, odd_folder)
        .toPandas()
        .set_index("compound")
    )
    by_compound = reliable_stints(odd_folder).groupby("compound")
    assert sorted(intervals.index) == sorted(by_compound.groups)
    for compound, stints in by_compound:
        totals, sizes = (
            stints.groupby("race_id").deg_rate.agg(["sum", "size"]).to_numpy().T
        )
        sample_idx = np.random.default_rng(0).integers(
            len(sizes), size=(50_000, len(sizes))
        )
        q01, q05, q95, q99 = np.quantile(
            totals[sample_idx].sum(axis=1) / sizes[sample_idx].sum(axis=1),
            [0.01, 0.05, 0.95, 0.99],
        )
        actual = intervals.loc[compound]
        assert (actual.races, actual.stints) == (len(sizes), len(stints))
        assert actual.mean_deg_rate == approx(stints.deg_rate.mean())
        assert (
            q01 - 1e-9 <= actual.low_deg_rate <= q05 + 1e-9
            and q95 - 1e-9 <= actual.high_deg_rate <= q99 + 1e-9
        )


def test_similar_stints_match_brute_force_nearest_neighbours(spark, odd_folder):
    stints = reliable_stints(odd_folder).dropna(subset=["season", "location"])
    pairs = stints.merge(
        stints.add_prefix("match_"),
        left_on=["location", "compound"],
        right_on=["match_location", "match_compound"],
    )
    scales = {"total_laps": 0.2, "base_pace": 1, "deg_rate": 50}
    scaled_diffs = [
        (pairs[name] - pairs[f"match_{name}"]) * scale for name, scale in scales.items()
    ]
    pairs["truth"] = np.linalg.norm(scaled_diffs, axis=0)
    pairs = pairs.query("match_season < season").sort_values([*STINT_KEYS, "truth"])

    actual = (
        learned.similar_stints(spark, odd_folder)
        .orderBy(*STINT_KEYS, "match_no")
        .toPandas()
        .merge(pairs, how="left")
    )
    assert len(actual) > 0
    assert actual.distance.to_numpy() == approx(actual.truth.to_numpy())
    assert actual.distance.to_numpy() == approx(
        pairs.groupby(STINT_KEYS).head(3).truth.to_numpy()
    )


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark):
    folder = sample_folder("sf0.01")
    features = ["length_z", "wear_z"]
    points = reliable_stints(folder).merge(
        learned.stint_clusters(spark, folder).toPandas(), how="outer"
    )
    for feature, raw in zip(
        features, (points.total_laps, points.deg_rate.clip(-0.5, 0.5))
    ):
        assert points[feature].to_numpy() == approx(
            ((raw - raw.mean()) / raw.std(ddof=0)).to_numpy(), abs=1e-6
        )
    centroids = points.groupby("cluster_no")[features].mean()
    squared_distances = (
        (points[features].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == points.cluster_no).mean() >= 0.98
    assert squared_distances.min(axis=1).mean() <= 0.5


def test_approx_lap_quantiles_are_within_rank_tolerance(spark):
    folder = sample_folder("sf0.01")
    groups = dict(
        list(
            query_as_pandas(folder, "select_existing")
            .fillna({"location": "?"})
            .groupby(["location", "compound"])
        )
    )
    estimates = racing.approx_lap_quantiles(spark, folder).fillna("?").collect()
    assert len(estimates) == len(groups)
    for location, compound, num_laps, *quantiles in estimates:
        lap_times = groups[location, compound].lap_time_s
        assert num_laps == len(lap_times)
        for p, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (lap_times < estimate).sum() <= (p + 0.005) * num_laps + 1
            assert (lap_times <= estimate).sum() >= (p - 0.005) * num_laps - 1


def test_approx_distinct_drivers_matches_exact_rollup(spark, odd_folder):
    laps_df = spark.createDataFrame(run_reference_query(odd_folder, "select_existing"))
    exact_df = laps_df.rollup("season", "location").agg(
        F.grouping_id(),
        F.count("*"),
        F.count_distinct("driver_id"),
        F.count_distinct("race_id", "driver_id"),
    )
    levels = {0: "location", 1: "season", 3: "all"}
    expected = {
        (levels[level], season, location, *counts)
        for season, location, level, *counts in exact_df.collect()
    }
    assert set(rows_of(racing.approx_distinct_drivers(spark, odd_folder))) == expected


def test_flags_injected_anomalies_but_not_normal_race_events(spark):
    rng = np.random.default_rng(0)
    tyre_ages = np.array([*range(1, 21), *range(1, 21)])
    lap_times = 90 + 0.15 * tyre_ages + rng.normal(0, 0.15, (9, 40))
    lap_times[:, 19:21] += 12
    lap_times[:, 7:9] += 30
    lap_times[:, 24:29] += 6
    lap_times[1, 33:] += 3.5
    lap_times[2, 12] *= 2
    lap_times[3, 15] -= 20
    lap_times[4, [5, 11, 12, 30]] += 4
    pit_durations = [21.0 if lap == 20 else None for lap in range(1, 41)]
    laps = [
        lap
        for driver_id, trace in enumerate(lap_times.tolist())
        for lap in make_drive_laps(
            *zip(trace, ["A3"] * 40, tyre_ages.tolist(), pit_durations),
            driver_id=driver_id,
        )
    ]
    safety_car = [{"id": 1, "race_id": 1, "startlap": 8, "endlap": 9, "type": "SC"}]
    flagged_df = anomalies.detect_anomalous_drives(
        make_timing_data(spark, laps, fcyphases=safety_car).tagged_laps
    )
    assert rows_of(flagged_df, "driver_id", "suspect", "reasons", "first_lap") == [
        (1, "damage", "sustained_slow_running", 34),
        (2, "timing", "missed_crossing", 13),
        (3, "timing", "impossibly_fast_lap", 16),
    ]


def test_flags_guest_drive_with_copied_lap_times(spark, tmp_path):
    lap_times = 90 + np.random.default_rng(0).normal(0, 0.15, (5, 30))
    lap_times[4, 10:16] = lap_times[0, 10:16]
    drives = [
        make_drive_laps(*zip(trace), driver_id=driver_id)
        for driver_id, trace in enumerate(lap_times.tolist())
    ]
    lookup_tables = {
        "races": [{"id": 1}],
        "drivers": [{"id": driver_id} for driver_id in range(5)],
    }
    folder = write_dataset(
        tmp_path,
        laps=sum(drives[:3], []),
        guest_laps=sum(drives[3:], []),
        **lookup_tables,
    )
    flagged_df = learned.unusual_guest_drives(spark, folder)
    assert rows_of(flagged_df, "driver_id", "suspect", "reasons") == [
        (4, "timing", "copied_times")
    ]
