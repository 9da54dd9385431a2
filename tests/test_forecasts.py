"""Tests for forecast accuracy and target leakage on a held-out season."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pytest import approx

from lapwise.models.compounds import LABELS
from lapwise.queries import learned
from lapwise.sources.schemas import DATABASE_TABLES
from tests.support import (
    assert_tables_equal,
    make_drive_laps,
    run_reference_query,
    rows_of,
    sample_folder,
    write_dataset,
)


def area_under_roc(y_true: pd.Series, y_score: pd.Series) -> float:
    num_positives = y_true.sum()
    return (y_score.rank()[y_true].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(y_true) - num_positives)
    )


def f1_score(y_pred: pd.Series, y_true: pd.Series) -> float:
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())


def copy_with_modified_outcomes(
    source: str, target, table_name: str, get_overrides
) -> str:
    """Copy a dataset, updating the held-out season's rows in ``table_name`` with values from ``get_overrides``."""
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in DATABASE_TABLES
    }
    holdout_race_ids = {
        race["id"] for race in tables["races"] if race["season"] == 2019
    }
    tables[table_name] = [
        row | get_overrides(row) if row["race_id"] in holdout_race_ids else row
        for row in tables[table_name]
    ]
    return write_dataset(target, **tables)


def test_lap_time_forecast_beats_circuit_median_baseline(spark):
    folder = sample_folder("sf0.01")
    green_laps = (
        run_reference_query(folder, "green_laps")
        .to_pandas()
        .merge(run_reference_query(folder, "season_races").to_pandas())
    )
    train = green_laps.query("season < 2019")
    laps = green_laps.query("season == 2019").merge(
        learned.lap_time_forecast(spark, folder).toPandas(), how="outer"
    )
    baseline = laps.location.map(train.groupby("location").lap_time_s.median()).fillna(
        train.lap_time_s.median()
    )
    assert laps[["season", "pred_lap_s"]].notna().all(axis=None)
    assert (laps.pred_lap_s - laps.lap_time_s).abs().mean() <= 0.5 * (
        baseline - laps.lap_time_s
    ).abs().mean()


def test_lap_time_forecast_distinguishes_late_laps_and_is_robust_to_stoppage_outlier(
    spark, tmp_path
):
    fuel_burn_laps = [(100 - 0.02 * lap, "A3", lap % 40) for lap in range(1, 401)]
    laps_with_stoppage = [*fuel_burn_laps[:200], (1800, "A3", 1), *fuel_burn_laps[201:]]
    folder = write_dataset(
        tmp_path,
        laps=[
            *make_drive_laps(*laps_with_stoppage, race_id=2018),
            *make_drive_laps(*fuel_burn_laps, race_id=2019),
        ],
        races=[
            {"id": year, "season": year, "location": "Yelabry", "nolapsplanned": 400}
            for year in (2018, 2019)
        ],
        drivers=[{"id": 1}],
    )
    forecasts = dict(
        learned.lap_time_forecast(spark, folder).select("lap", "pred_lap_s").collect()
    )
    assert [forecasts[lap] for lap in (101, 250, 400)] == approx(
        [97.98, 95, 92], abs=0.2
    )


def test_retirement_risk_distinguishes_grid_positions_in_large_field(spark, tmp_path):
    starters = [
        {
            "race_id": season,
            "driver_id": position,
            "gridposition": position,
            "status": "DNF" if position % 10 < position / 80 else "F",
        }
        for season in (2018, 2019)
        for position in range(1, 401)
    ]
    folder = write_dataset(
        tmp_path,
        starterfields=starters,
        races=[{"id": year, "season": year} for year in (2018, 2019)],
    )
    risks = dict(
        learned.retirement_risk(spark, folder)
        .select("driver_id", "dnf_probability")
        .collect()
    )
    assert risks[30] + 0.05 < risks[100] < risks[400] - 0.05


def test_pit_stop_forecast_meets_auc_threshold_and_is_calibrated(spark):
    laps = learned.pit_stop_forecast(spark, sample_folder("sf0.01")).toPandas()
    assert area_under_roc(laps.is_pit, laps.pit_probability) >= 0.85
    assert laps.pit_probability.mean() == approx(laps.is_pit.mean(), abs=0.01)


def test_retirement_risk_meets_auc_threshold_and_is_calibrated(spark):
    starts = learned.retirement_risk(spark, sample_folder("sf0.1")).toPandas()
    assert area_under_roc(starts.retired, starts.dnf_probability) >= 0.65
    assert starts.dnf_probability.mean() == approx(starts.retired.mean(), abs=0.03)


def test_compound_predictions_beat_majority_class_baseline(spark):
    stints = learned.missing_compound_guess(spark, sample_folder("sf0.01")).toPandas()
    labelled = stints.query("compound != 'UNK'")
    assert len(labelled) < len(stints) and stints.guessed_compound.isin(LABELS).all()
    assert (
        labelled.compound == labelled.guessed_compound
    ).mean() >= labelled.compound.value_counts(normalize=True).max() + 0.15


def test_podium_forecast_beats_position_baseline(spark):
    folder = sample_folder("sf0.1")
    laps, races, grid = (
        run_reference_query(folder, name).to_pandas()
        for name in ("clean_laps", "season_races", "starter_grid")
    )
    laps = laps.merge(races).merge(grid.dropna(subset="resultposition"))
    laps["on_podium"] = laps.resultposition.between(1, 3)
    train = laps.query("season < 2019")
    holdout = laps.query("season == 2019")
    predictions = holdout.merge(
        learned.podium_forecast(spark, folder).toPandas(), how="outer"
    )
    baseline = predictions.position.map(
        train.groupby("position").on_podium.mean()
    ).fillna(train.on_podium.mean())
    assert (
        len(predictions) == len(holdout)
        and predictions.podium_probability.between(0, 1).all()
    )
    assert (
        (predictions.podium_probability - predictions.on_podium) ** 2
    ).mean() <= 0.8 * ((baseline - predictions.on_podium) ** 2).mean()


def test_yellow_phase_labels_match_recorded_phases_and_predictions_meet_f1_thresholds(
    spark,
):
    folder = sample_folder("sf0.1")
    predictions = learned.yellow_phase_detection(spark, folder).toPandas()
    reference_laps = (
        run_reference_query(folder, "laps_under_fcy")
        .to_pandas()
        .merge(run_reference_query(folder, "season_races").to_pandas())
    )
    assert set(
        zip(predictions.race_id, predictions.lap, predictions.label.fillna("other"))
    ) == {
        (
            (
                lap.race_id,
                lap.lap,
                min({"SC", "VSC", "other"} & {*lap.fcy_types.split(","), "other"}),
            )
            if lap.under_fcy
            else (lap.race_id, lap.lap, "green")
        )
        for lap in reference_laps.query("season == 2019").itertuples()
    }
    y_pred = predictions.dropna().guessed_label
    y_true = predictions.dropna().label
    assert f1_score(y_pred != "green", y_true != "green") >= 0.9
    assert (
        f1_score(y_pred == "SC", y_true == "SC") >= 0.9
        and f1_score(y_pred == "VSC", y_true == "VSC") >= 0.7
    )


def test_yellow_phases_are_suggested_only_for_races_without_recorded_phases(
    spark, tmp_path
):
    def make_lap_times(race_id: int) -> list[tuple]:
        yellow_lap_times = dict.fromkeys(
            range(3 + race_id % 5, 6 + race_id % 5), 135
        ) | {20: 117, 21: 117}
        return [
            (yellow_lap_times.get(lap, 90) if race_id else 90,) for lap in range(1, 31)
        ]

    phases = [
        (race_id, 3 + race_id % 5, 5 + race_id % 5, "SC") for race_id in range(2, 20)
    ] + [(race_id, 20, 21, "VSC") for race_id in range(2, 20)]
    folder = write_dataset(
        tmp_path,
        laps=[
            lap
            for race_id in range(20)
            for lap in make_drive_laps(*make_lap_times(race_id), race_id=race_id)
        ],
        fcyphases=[
            dict(zip(["race_id", "startlap", "endlap", "type"], row), id=phase_id)
            for phase_id, row in enumerate(phases)
        ],
        races=[{"id": race_id} for race_id in range(20)],
        drivers=[{"id": 1}],
    )
    # The classes are separable, so fitting needs a line search, which must still work after another job's Observation.
    spark.range(1).observe(
        observation := Observation(), F.count("*").alias("rows")
    ).collect()
    assert observation.get == {"rows": 1}
    suggested = learned.unrecorded_yellow_phases(spark, folder).drop("confidence")
    assert rows_of(suggested) == [(1, "SC", 4, 6), (1, "VSC", 20, 21)]


def test_podium_and_yellow_phase_predictions_are_null_without_training_seasons(
    spark, tmp_path
):
    starters = [{"race_id": 1, "driver_id": 1, "resultposition": 3, "status": "DQ"}]
    tables = {
        "races": [{"id": 1, "season": 2019}],
        "drivers": [{"id": 1}],
        "starterfields": starters,
    }
    folder = write_dataset(tmp_path, laps=make_drive_laps((90,)), **tables)
    assert rows_of(learned.podium_forecast(spark, folder)) == [(1, 1, 1, 1, True, None)]
    assert rows_of(learned.yellow_phase_detection(spark, folder)) == [
        (1, 1, "green", None)
    ]


def test_podium_forecast_has_no_leakage_from_results_or_later_laps(
    spark, odd_folder, tmp_path
):
    def perturb_later_lap(lap: dict) -> dict:
        return (
            {"racetime": "1", "laptime": "1", "pitstopduration": 20.0}
            if lap["lapno"] > 10
            else {}
        )

    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path / "laps", "laps", perturb_later_lap
    )
    modified_folder = copy_with_modified_outcomes(
        modified_folder,
        tmp_path,
        "starterfields",
        lambda row: {"resultposition": row["driver_id"]},
    )
    original, modified = (
        learned.podium_forecast(spark, folder)
        .where("lap <= 10")
        .drop("on_podium")
        .toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert (
        original.num_rows > 0
        and original.to_pandas().podium_probability.between(0, 1).all()
    )
    assert_tables_equal(
        original,
        modified.join(original, ["race_id", "lap", "position"], join_type="left semi"),
    )


def test_yellow_phase_detection_has_no_leakage_from_holdout_phases_or_progress(
    spark, odd_folder, tmp_path
):
    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path / "laps", "laps", lambda lap: {"startlapprog_sc": 0.0}
    )
    modified_folder = copy_with_modified_outcomes(
        modified_folder,
        tmp_path,
        "fcyphases",
        lambda row: {"startlap": 1, "endlap": 99, "type": "VSC"},
    )
    original, modified = (
        learned.yellow_phase_detection(spark, folder).toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert original.num_rows > 0 and original["guessed_label"].null_count == 0
    assert_tables_equal(original.drop("label"), modified.drop("label"))


def test_lap_time_forecast_has_no_target_leakage(spark, odd_folder, tmp_path):
    def increase_lap_time(lap: dict) -> dict:
        return (
            {"laptime": "1" + lap["laptime"]}
            if (lap["laptime"] or "").startswith("90.")
            else {}
        )

    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path, "laps", increase_lap_time
    )
    original, modified = (
        learned.lap_time_forecast(spark, folder).drop("lap_time_s").toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert (
        original.num_rows > 0
        and np.isfinite(np.log(original["pred_lap_s"].to_numpy())).all()
    )
    assert_tables_equal(original, modified, tolerance=1e-6)


def test_pit_stop_forecast_has_no_leakage_from_current_or_later_stops(
    spark, odd_folder, tmp_path
):
    def add_pit_stop(lap: dict) -> dict:
        return (
            {"pitstopduration": 20.0, "nextcompound": "A2"}
            if lap["lapno"] >= 15
            else {}
        )

    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path, "laps", add_pit_stop
    )
    original, modified = (
        learned.pit_stop_forecast(spark, folder)
        .where("lap <= 15")
        .drop("is_pit")
        .toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert (
        original.num_rows > 0
        and original.to_pandas().pit_probability.between(0, 1).all()
    )
    assert_tables_equal(original, modified)


def test_retirement_risk_has_no_target_leakage(spark, odd_folder, tmp_path):
    def mark_retired(starter: dict) -> dict:
        return {
            "status": starter["status"] and "DNF",
            "resultposition": 1,
            "completedlaps": 0,
        }

    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path, "starterfields", mark_retired
    )
    original, modified = (
        learned.retirement_risk(spark, folder).drop("retired").toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert (
        original.num_rows > 0
        and original.to_pandas().dnf_probability.between(0, 1).all()
    )
    assert_tables_equal(original, modified)


def test_compound_predictions_have_no_leakage_from_same_race_compounds(
    spark, odd_folder, tmp_path
):
    def swap_compound(lap: dict) -> dict:
        return {
            "compound": {"A2": "A4", "A4": "A2"}.get(lap["compound"], lap["compound"]),
            "nextcompound": None,
        }

    modified_folder = copy_with_modified_outcomes(
        odd_folder, tmp_path, "laps", swap_compound
    )
    original, modified = (
        learned.missing_compound_guess(spark, folder).drop("compound").toArrow()
        for folder in (odd_folder, modified_folder)
    )
    assert original.num_rows > 0 and set(
        original["guessed_compound"].to_pylist()
    ) <= set(LABELS)
    assert_tables_equal(original, modified)
