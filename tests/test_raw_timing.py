"""Tests for metrics derived from timing feed messages, using a race small enough to verify by hand."""

import pytest
from pytest import approx

from lapwise.dataset import TimingData
from lapwise.operators import timing
from tests.support import make_drive_messages, rows_of, make_timing_data


@pytest.fixture(scope="module", params=["spark", "cluster_spark"])
def race(request) -> TimingData:
    messages = [
        *make_drive_messages(1, 100, 100, 100),
        *make_drive_messages(2, 100, 80, compound="I"),
        *make_drive_messages(3, 122, None, 100, compound=None),
        *make_drive_messages(4, 125),
    ]
    grid = {1: 11, 2: 1, 3: 10, 5: 2}
    starters = [
        {"race_id": 1, "driver_id": driver_id, "gridposition": position}
        for driver_id, position in grid.items()
    ]
    phases = [
        {
            "id": 1,
            "race_id": 1,
            "type": "SC",
            "startracetime": 100.0,
            "endracetime": 140.0,
        },
        {
            "id": 2,
            "race_id": 1,
            "type": "VSC",
            "startracetime": 270.0,
            "endracetime": 300.0,
        },
        {
            "id": 3,
            "race_id": 1,
            "type": "SC",
            "startracetime": 50.0,
            "endracetime": None,
        },
    ]
    session = request.getfixturevalue(request.param)
    return make_timing_data(
        session, [], lap_feed=messages, starterfields=starters, fcyphases=phases
    )


def test_positions_and_gaps_stop_at_first_invalid_lap(race):
    gaps_df = timing.race_gaps(race.timed_feed_laps)
    assert rows_of(
        gaps_df,
        "lapno",
        "position",
        "driver_id",
        "race_time_ms",
        "gap_ms",
        "interval_ms",
    ) == [
        (1, 1, 1, 100_000, 0, 0),
        (1, 2, 2, 100_000, 0, 0),
        (1, 3, 3, 122_000, 22_000, 22_000),
        (1, 4, 4, 125_000, 25_000, 3_000),
        (2, 1, 2, 180_000, 0, 0),
        (2, 2, 1, 200_000, 20_000, 20_000),
        (3, 1, 1, 300_000, 0, 0),
    ]


def test_car_rejoins_behind_rival_on_tie(race):
    assert rows_of(
        timing.compute_pit_rejoin_positions(race.timed_feed_laps)
        .filter("lapno = 1")
        .drop("race_id", "lapno")
    ) == [
        (1, 1, 3, 3, 0, 4, 3_000),
        (2, 2, 3, 3, 0, 4, 3_000),
        (3, 3, 4, 4, 19_000, None, None),
        (4, 4, 4, 3, 25_000, None, None),
    ]


def test_driven_lap_counts_include_untimed_laps_and_starters_missing_from_feed(race):
    assert rows_of(
        timing.count_driven_laps(race.feed_laps, race["starterfields"]).drop("race_id")
    ) == [
        (1, 3, 3, 0, True),
        (2, 2, 3, 1, True),
        (3, 3, 3, 0, True),
        (4, 1, 3, 2, False),
        (5, 0, 3, 3, True),
    ]


def test_only_top_ten_on_dry_tyres_start_on_used_set(race):
    tyre_ages_df = timing.compute_starting_tyre_age(
        race.feed_laps, race["starterfields"]
    )
    assert rows_of(tyre_ages_df, "driver_id", "start_age") == [
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 0),
    ]


def test_fcy_lap_progress_includes_overlapping_but_not_adjacent_laps(race):
    progress_df = timing.fcy_lap_progress(race.timed_feed_laps, race["fcyphases"])
    assert rows_of(
        progress_df, "phase_id", "driver_id", "lapno", "start_share", "end_share"
    ) == [
        (1, 1, 2, 0, 0.4),
        (1, 2, 2, 0, 0.5),
        (1, 3, 1, approx(100 / 122), 1),
        (1, 4, 1, 0.8, 1),
        (2, 1, 3, 0.7, 1),
    ]


def test_fcy_race_progress_is_based_on_current_leader(race):
    progress_df = timing.compute_fcy_race_progress(
        race.timed_feed_laps, race["fcyphases"]
    )
    assert rows_of(
        progress_df, "phase_id", "startlap", "endlap", "startraceprog", "endraceprog"
    ) == [
        (1, 2, 2, 1.0, 1.5),
        (2, 3, None, 2.75, None),
        (3, 1, None, 0.5, None),
    ]
