"""Tests for stints, tyre degradation fits and backtests, using races small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lapwise.operators import backtest, scoring, stints, wear
from lapwise.sources.constants import create_literal_df
from tests.support import column, make_drive_laps, rows_of, make_timing_data

ONE_STOP = make_drive_laps(
    (95, "A4", 3),
    (90, "A4", 4),
    (90.5, "A4", 5),
    (91, "A4", 6),
    (94, "A4", 7, 21.0),
    (110, "A3", 1),
    (89, "A3", 2),
    (89.25, "A3", 3),
    (89.5, "A3", 4),
    (89.75, "A3", 5),
)
EVERY_BOUNDARY = make_drive_laps(
    (90, "A3", 1),
    (91, "A3", 2, 20.0),
    (92, "A3", 3),
    (93, "A4", 4),
    (94, "A4", 5),
    (90, "A4", 1),
    (None, "A4", 2, 25.0),
    (91, "A4", 3),
    (92, "A4", None),
    (93, "A4", 5),
    (94, None, 6),
    (95, "A4", 7, 23.0),
)


def test_fits_and_backtests_one_stop_race(spark):
    data = make_timing_data(spark, ONE_STOP)
    stint_laps_df = stints.number_stints(stints.estimate_pit_losses(data.clean_laps))
    columns = (
        "stint_no",
        "end_lap",
        "avg_lap_s",
        "pit_loss_est_s",
        "base_pace",
        "deg_rate",
        "pit_loss",
    )
    assert rows_of(
        stints.fit_stints(stints.index_pace_laps(stint_laps_df)), *columns
    ) == [
        approx((1, 5, 92.1, 3, 89.5, 0.5, 21)),
        approx((2, 10, 93.5, None, 88.75, 0.25, None)),
    ]
    predicted = column(
        backtest.actual_vs_predicted(data.indexed_laps), "pred_lap_s", "lap"
    )
    assert predicted == approx(
        [89.5, 90, 90.5, 91, 112.5, 88.75, 89, 89.25, 89.5, 89.75]
    )
    totals = rows_of(
        data.backtest_totals, "actual_total_s", "pred_total_s", "diff_s", "diff_pct"
    )
    assert totals == [approx((928, 919.75, -8.25, -0.889009))]


def test_detects_all_stint_boundary_types(spark):
    data = make_timing_data(spark, EVERY_BOUNDARY)
    backtest_rows = (
        backtest.actual_vs_predicted(data.indexed_laps).orderBy("lap").collect()
    )
    assert [row.stint_no for row in backtest_rows] == [1, 1, 2, 3, 3, 4, 4, 5, 5, 6, 7]
    assert [row.pred_lap_s for row in backtest_rows] == approx(
        [90, 110, 114, 92, 115, 89, 112, 91, 114, 116, 95]
    )
    assert [(row.lap, row.lap_seq) for row in backtest_rows[5:7]] == [(6, 6), (8, 7)]
    assert rows_of(data.backtest_totals, "actual_total_s", "pred_total_s") == [
        approx((1015, 1138))
    ]


def test_default_pit_loss_applies_only_when_no_stop_was_recorded(spark):
    fitted_df = stints.fit_stints(
        make_timing_data(spark, EVERY_BOUNDARY).indexed_laps, default_pit_loss_s=30
    )
    assert column(fitted_df, "pit_loss", "stint_no") == [20, 30, 30, 30, 30, 30, None]


def test_stint_fit_edge_cases(spark):
    def make_pit_lap(lap_time: float) -> tuple:
        return lap_time, "A3", 9, 21.0

    cases = {
        "the cut is strict": ([(90,), (90,), (93,)], (90, 0)),
        "laps are renumbered after the cut": ([(90,), (120,), (91,), (92,)], (89, 1)),
        "the median includes the pit lap": ([(90,), (96,), make_pit_lap(120)], (84, 6)),
        "all laps count if none survives": ([(110,), make_pit_lap(95)], (125, -15)),
        "one lap has no slope": ([make_pit_lap(95)], (95, 0)),
    }
    raw_laps = [
        lap
        for i, (laps, _) in enumerate(cases.values())
        for lap in make_drive_laps(*laps, driver_id=i)
    ]
    fits = rows_of(
        make_timing_data(spark, raw_laps).fitted_stints,
        "driver_id",
        "base_pace",
        "deg_rate",
    )
    assert dict(zip(cases, (fit[1:] for fit in fits))) == {
        name: approx(fit) for name, (_, fit) in cases.items()
    }


def test_scoring_skips_empty_stints_and_non_positive_pit_losses(spark):
    stint_rows = [
        (2, 90.0, 0.5, 20.0),
        (0, 80.0, 1.0, 22.0),
        (1, 91.0, 9.0, -5.0),
        (2, 92.0, -1.0, None),
    ]
    models_df = create_literal_df(
        spark,
        [(1, 1, stint_no, *stint) for stint_no, stint in enumerate(stint_rows)],
        "race_id long, driver_id long, stint_no long, "
        "total_laps long, base_pace double, deg_rate double, pit_loss double",
    )
    assert column(scoring.predict_laps(models_df), "pred_race_time_s", "lap_seq") == [
        90,
        200.5,
        291.5,
        383.5,
        474.5,
    ]
    assert rows_of(
        scoring.predict_totals(models_df), "stints", "laps", "pred_total_s"
    ) == [(3, 5, 474.5)]


def test_backtest_with_index_origin_one_matches_fitted_line(spark):
    data = make_timing_data(spark, make_drive_laps((90,), (90.5,), (91,), (91.5,)))
    backtest_df = backtest.actual_vs_predicted(data.indexed_laps, index_origin=1)
    assert column(backtest_df, "residual_s", "lap") == approx([0] * 4)
    assert backtest.backtest_totals(
        data.fitted_stints, index_origin=1
    ).first().diff_s == approx(0)
    assert data.backtest_totals.first().diff_s == approx(-2)


@pytest.mark.parametrize("rows", [1, 4, 5, 11])
def test_rolling_median_window_is_centred_and_truncated_at_edges(spark, rows):
    smoothed_df = stints.estimate_pit_losses(
        make_timing_data(spark, ONE_STOP).clean_laps, rows
    )
    lap_times = pd.Series([float(lap["laptime"]) for lap in ONE_STOP])
    expected = [
        lap_times[max(0, i - rows // 2) : i + (rows + 1) // 2].median()
        for i in range(len(lap_times))
    ]
    assert column(smoothed_df, "rolling_med", "lap") == expected


def test_detects_tyre_cliff_at_known_breakpoint(spark):
    x = np.arange(1, 21)
    lap_times = 90 + 0.02 * x + 0.3 * np.maximum(0, x - 14)
    data = make_timing_data(
        spark, make_drive_laps(*((lap_time,) for lap_time in lap_times.tolist()))
    )
    cliff = wear.tyre_cliffs(stints.filter_pace_laps(data.indexed_laps)).first()
    assert (cliff.break_lap, cliff.rate_before, cliff.rate_after) == approx(
        (14, 0.02, 0.32)
    )
    assert cliff.broken_sse == approx(0, abs=1e-9)


def test_fuel_and_tyre_effects_are_identifiable_only_with_a_pit_stop(spark):
    def make_laps(tyre_ages: list[int], **ids) -> list[dict]:
        base_pace = 90 + ids["driver_id"]
        return make_drive_laps(
            *(
                (base_pace - 0.05 * lap + 0.11 * age, "A3", age)
                for lap, age in enumerate(tyre_ages, 1)
            ),
            **ids
        )

    raw_laps = make_laps([*range(1, 9), *range(1, 9)], driver_id=1) + make_laps(
        list(range(1, 17)), driver_id=2
    )
    data = make_timing_data(
        spark, raw_laps + make_laps(list(range(1, 17)), driver_id=1, race_id=2)
    )
    assert rows_of(
        wear.fit_fuel_and_tyre_effects(data.green_laps),
        "race_id",
        "lap_effect_s",
        "age_effect_s",
        "rmse_s",
    ) == [
        approx((1, -0.05, 0.11, 0), abs=1e-9),
        (2, None, None, None),
    ]


def matched(spark, raw_laps: list[dict], *ranges: tuple):
    stint_rows = [
        (1, 1, stint_no, start, end) for stint_no, (start, end) in enumerate(ranges, 1)
    ]
    stints_df = create_literal_df(
        spark,
        stint_rows,
        "race_id long, driver_id long, stint_no long, start_lap long, end_lap long",
    )
    return stints.join_laps_to_stints(
        make_timing_data(spark, raw_laps).clean_laps, stints_df
    )


@pytest.mark.parametrize(
    ("ranges", "laps_of_stints"),
    [
        ([(1, 20), (5, 8)], {1: range(1, 21), 2: range(5, 9)}),
        ([(1, 17), (15, 33), (38, 38)], {1: range(1, 18), 2: range(15, 34), 3: [38]}),
        (
            [(-(2**63), 2**63 - 1), (39, 5000), (9, 3), (None, 9)],
            {1: range(1, 41), 2: [39, 40]},
        ),
        ([], {}),
    ],
    ids=["nested", "overlap and gap", "odd bounds", "no stints"],
)
def test_range_join_matches_lap_to_every_containing_stint(
    spark, ranges, laps_of_stints
):
    actual = rows_of(
        matched(spark, make_drive_laps(*[(90,)] * 40), *ranges), "stint_no", "lap"
    )
    assert actual == [
        (stint_no, lap) for stint_no, laps in laps_of_stints.items() for lap in laps
    ]


def test_position_breaks_tie_for_duplicate_lap_on_stint_boundary(spark):
    raw_laps = make_drive_laps((90, "A4"), (90, "A4"))
    raw_laps.append(raw_laps[1] | {"position": 5, "compound": "A3"})
    data = make_timing_data(spark, raw_laps)
    joined_df = stints.join_laps_to_stints(
        data.clean_laps, stints.get_stint_ranges(data.stint_laps)
    )
    assert rows_of(joined_df, "stint_no", "lap", "position") == [
        (1, 1, 1),
        (1, 2, 1),
        (2, 2, 5),
    ]
    assert matched(spark, raw_laps, (1, 2), (2, 2)).count() == 5


def test_modal_compound_is_most_frequent_with_alphabetical_tiebreak(spark):
    raw_laps = make_drive_laps(
        *((90, compound) for compound in "A2 A4 A4 A5 A5 A3 A3 A5 A1".split())
    )
    modes_df = stints.get_modal_compound(matched(spark, raw_laps, (1, 4), (5, 9)))
    assert rows_of(modes_df, "stint_no", "compound") == [(1, "A4"), (2, "A3")]
