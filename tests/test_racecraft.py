"""Tests for battles, undercuts, pit laps and strategies, using races small enough to verify by hand."""

from functools import cache

import pytest
from pytest import approx

from lapwise.dataset import TimingData
from lapwise.models import race_plans
from lapwise.operators import laps, racecraft, strategy, wear
from lapwise.plans.plan_scoring import recommend_plans
from lapwise.sources.constants import create_literal_df
from tests.support import (
    assert_tables_equal,
    make_drive_laps,
    run_reference_query,
    rows_of,
    sample_folder,
    table,
    make_timing_data,
)


def make_position_laps(
    spark, running_orders: list[str], **extra_columns: dict[tuple[int, int], float]
):
    """Build lap positions from each lap's running order. Each extra column maps (driver, lap) to a value."""
    rows = [
        {"race_id": 1, "lapno": lapno, "position": position, "driver_id": int(driver)}
        | {
            name: values.get((int(driver), lapno))
            for name, values in extra_columns.items()
        }
        for lapno, order in enumerate(running_orders, 1)
        for position, driver in enumerate(order, 1)
    ]
    return racecraft.get_lap_positions(table(spark, "laps", rows))


def test_battle_ends_when_gap_exceeds_threshold_or_car_ahead_changes(spark):
    gaps_by_driver = {
        2: [0.5, 1.0, 0.0, 1.001, 0.2, 0.2, 0.2],
        3: [9, 9, 9, 0.3, 0.3, 0.3, 0.3],
    }
    intervals = {
        (driver, lapno): gap
        for driver, gaps in gaps_by_driver.items()
        for lapno, gap in enumerate(gaps, 1)
    }
    battles_df = racecraft.close_battles(
        make_position_laps(spark, ["123"] * 5 + ["213"] * 2, interval=intervals)
    )
    assert rows_of(battles_df) == [(1, 2, 1, 3, 1, 3, 0.5, 0.0)]


def test_undercut_requires_car_ahead_to_pit_one_to_five_laps_later(spark):
    pit_durations = {
        (2, 2): 20.0,
        (3, 2): 20.0,
        (1, 3): 20.0,
        (3, 4): 20.0,
        (1, 10): 20.0,
        (3, 9): 20.0,
        (2, 11): 20.0,
    }
    attempts_df = racecraft.find_undercut_attempts(
        make_position_laps(
            spark, ["123"] * 3 + ["213"] * 8, pitstopduration=pit_durations
        )
    )
    assert rows_of(attempts_df.drop("race_id")) == [
        (1, 10, 2, 11, None, None, None),
        (2, 2, 1, 3, 1, 2, True),
        (3, 9, 1, 10, 3, 2, False),
    ]


def test_best_pit_lap_is_at_degradation_crossover(spark):
    soft_laps = [
        (90 + 0.5 * age, "A4", age, 20.0 if age == 6 else None) for age in range(1, 7)
    ]
    hard_laps = [(90.25 + 0.125 * age, "A2", age) for age in range(1, 7)]
    best_pit_df = strategy.best_pit_lap(
        make_timing_data(spark, make_drive_laps(*soft_laps, *hard_laps)).fitted_stints
    )
    # Soft laps 4 to 6 cost 91.5 + 92 + 92.5, and hard laps 7 to 9 cost 91 + 91.125 + 91.25.
    assert rows_of(
        best_pit_df, "stint_no", "actual_laps", "combined_laps", "best_laps", "gain_s"
    ) == [(1, 6, 12, 3, approx(2.625))]


def test_survival_treats_stints_without_pit_stop_as_censored(spark):
    stints = [(1, 20.0), (2, None), (2, 20.0), (3, 20.0), (3, None)]
    lap_rows = [
        lap
        for driver_id, (length, pit_duration) in enumerate(stints)
        for lap in make_drive_laps(
            *[(90,)] * (length - 1),
            (90, "A3", length, pit_duration),
            driver_id=driver_id,
        )
    ]
    assert rows_of(
        wear.estimate_stint_survival(make_timing_data(spark, lap_rows).fitted_stints)
    ) == [
        ("A3", 1, 5, 1, 0, approx(0.8)),
        ("A3", 2, 4, 1, 1, approx(0.6)),
        ("A3", 3, 2, 1, 1, approx(0.3)),
    ]


def test_compound_names_are_mapped_by_season(spark):
    seasons = [2015, 2016, 2018, 2019, None]
    lap_rows = [
        lap
        for race_id in range(5)
        for lap in make_drive_laps((90, "A4"), (90, "A5"), (90, "a4"), race_id=race_id)
    ]
    data = make_timing_data(
        spark,
        lap_rows,
        races=[
            {"id": race_id, "season": season} for race_id, season in enumerate(seasons)
        ],
    )
    mapped_df = laps.map_compound_names(data.clean_laps)
    assert mapped_df.count() == 15
    assert rows_of(
        mapped_df.dropna(subset="compound_name"), "season", "compound", "compound_name"
    ) == [
        (2015, "A4", "supersoft"),
        (2016, "A4", "supersoft"),
        (2016, "A5", "ultrasoft"),
        (2018, "A4", "soft"),
        (2018, "A5", "supersoft"),
        (2019, "A4", "C3"),
    ]


@pytest.mark.parametrize(
    ("pit_loss_s", "cost_s", "stints"),
    [
        (22, 10, [("A2", 10)]),
        (5.8, 9.8, [("A4", 5), ("A4", 5)]),
        (5, 8.4, [("A4", 3), ("A4", 3), ("A4", 4)]),
    ],
)
def test_pit_stop_is_recommended_only_if_it_saves_time(
    spark, pit_loss_s, cost_s, stints
):
    models_df = create_literal_df(
        spark,
        [
            (1, 10, "A2", 1.0, 0.0, 30),
            (1, 10, "A4", -1.0, 0.7, 6),
            (2, 0, "A2", 1.0, 0.0, 30),
        ],
        "race_id long, nolapsplanned long, compound string, pace double, wear double, life long",
    )
    plans_df = race_plans.find_fastest_plans(models_df, pit_loss_s)
    assert rows_of(plans_df, "race_id", "cost_s") == [(1, approx(cost_s))]
    assert (
        rows_of(race_plans.explode_plan_stints(plans_df), "compound", "total_laps")
        == stints
    )


@pytest.mark.parametrize("tables", ["odd", "ordinary"])
def test_plans_minimise_cost_under_prior_season_models(
    cluster_spark, odd_folder, tmp_path, tables
):
    folder = odd_folder if tables == "odd" else sample_folder("sf0.01")
    plans = recommend_plans(TimingData(cluster_spark, folder), tmp_path).collect()
    models = run_reference_query(folder, "tyre_models")
    assert_tables_equal(
        cluster_spark.read.parquet(f"{tmp_path}/tyre_models.parquet"), models
    )
    costs = {}
    for tyre in models.to_pandas().query("nolapsplanned > 0").itertuples():
        for length in range(1, tyre.life + 1):
            driving_cost = sum(tyre.pace + tyre.wear * age for age in range(length))
            costs.setdefault(tyre.race_id, {})[tyre.compound, length] = (
                driving_cost + 22
            )

    @cache
    def find_min_cost(race_id: int, laps_left: int) -> float:
        candidates = (
            cost + find_min_cost(race_id, laps_left - n)
            for (_, n), cost in costs[race_id].items()
            if n <= laps_left
        )
        return min(candidates, default=-22.0)

    assert plans and sorted(plan.race_id for plan in plans) == sorted(costs)
    for plan in plans:
        recomputed_cost = (
            sum(
                costs[plan.race_id][stint]
                for stint in zip(plan.compounds, plan.stint_laps)
            )
            - 22
        )
        assert sum(plan.stint_laps) == plan.nolapsplanned
        assert (
            plan.cost_s
            == approx(recomputed_cost)
            == find_min_cost(plan.race_id, plan.nolapsplanned)
        )
