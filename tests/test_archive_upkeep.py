"""Tests for repairing laps, estimating unrecorded pit stops and archiving finished races."""

import pytest

from lapwise.dataset import TimingData
from lapwise.errors import ConfigurationError, DataCheckError
from lapwise.operators.repairs import estimate_unrecorded_pit_stops
from lapwise.plans.repairs import repair_laps
from lapwise.plans.season_close import archive_finished_races
from lapwise.sources.schemas import DATABASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_drive_laps,
    make_drive_messages,
    rows_of,
    make_timing_data,
    write_dataset,
)


def test_repair_uses_only_stored_values_and_changes_only_lap_times(spark, tmp_path):
    # The invalid times are synthetic.
    times_by_lap = {
        1: ("junk", "95.1"),
        2: (None, None),
        3: ("90", "276.3"),
        5: ("92", "460"),
        6: ("0", ""),
        7: ("-1", "640"),
    }
    raw_laps = [
        {
            "race_id": 1,
            "lapno": lapno,
            "position": 4,
            "driver_id": 1,
            "laptime": lap_time,
            "racetime": race_time,
            "gap": 1.5,
        }
        for lapno, (lap_time, race_time) in times_by_lap.items()
    ]
    repair_log_df = repair_laps(make_timing_data(spark, raw_laps), tmp_path)
    assert rows_of(
        repair_log_df.selectExpr(
            "lapno", "position", "round(lap_time_s, 6)", "old_laptime"
        )
    ) == [
        (1, 4, 95.1, "junk"),
        (2, 4, 91.2, None),
        (4, None, 91.7, None),
        (6, 4, None, "0"),
        (7, 4, None, "-1"),
    ]
    expected_laps = [
        raw_laps[0] | {"laptime": "95.1"},
        raw_laps[1] | {"laptime": "91.2"},
        *raw_laps[2:],
    ]
    assert_tables_equal(
        TimingData(spark, tmp_path)["laps"], make_arrow_table("laps", expected_laps)
    )


def test_unrecorded_pit_stop_estimate_falls_back_from_laps_to_race_to_default(spark):
    tyre_change_laps = [
        (90, "A3", 1),
        (90, "A3", 2),
        (94, "A3", 3),
        (110, "A3", 1),
        (90, "A3", 2),
    ]
    raw_laps = [
        *(
            lap
            for race_id in (1, 2, 3)
            for lap in make_drive_laps(*tyre_change_laps, race_id=race_id)
        ),
        *make_drive_laps(
            (90, "A3", 1, 19.0),
            (90, "A4", 1, 20.0),
            (90, "A2", 1),
            (90, "A3", 2),
            race_id=2,
            driver_id=2,
        ),
    ]
    fcy_phases = [
        {"id": race_id, "race_id": race_id, "startlap": 4, "endlap": 4}
        for race_id in (2, 3)
    ]
    pit_stops_df = estimate_unrecorded_pit_stops(
        make_timing_data(spark, raw_laps, fcyphases=fcy_phases).tagged_laps
    )
    assert rows_of(
        pit_stops_df,
        "race_id",
        "lap",
        "in_lap_s",
        "out_lap_s",
        "est_duration_s",
        "source",
    ) == [
        (1, 3, 94, 110, 24, "laps"),
        (2, 3, 94, 110, 19.5, "race"),
        (3, 3, 94, 110, 22, "default"),
    ]


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory) -> TimingData:
    """Build a season where race 1 is finished, race 2 is in progress, race 3 is not in the calendar and race 4 is archived."""
    folder = write_dataset(
        tmp_path_factory.mktemp("season"),
        races=[
            {"id": 1, "nolapsplanned": 2},
            {"id": 2, "nolapsplanned": 9},
            {"id": 4, "nolaps": 1},
        ],
        drivers=[{"id": 1}, {"id": 2}],
        laps=[
            *make_drive_laps((70,), (70,), (70,)),
            *make_drive_laps((80,), race_id=4),
        ],
        starterfields=[
            {"race_id": race_id, "driver_id": 1, "team": "Red"} for race_id in (1, 2)
        ],
        fcyphases=[
            {"id": race_id, "race_id": race_id, "startracetime": 10.0, "endlap": 7}
            for race_id in (1, 2)
        ],
        lap_feed=[
            *(
                message
                for race_id in (1, 2, 3)
                for message in make_drive_messages(1, 90.125, 90, race_id=race_id)
            ),
            *make_drive_messages(2, 91, 91),
        ],
        race_rulings=[{"ruling_id": 1, "race_id": 1, "driver_id": 1, "ruling": "DQ"}],
    )
    return TimingData(spark, folder)


def test_archives_only_finished_races_and_is_idempotent(spark, season, tmp_path):
    assert rows_of(archive_finished_races(season, tmp_path / "first")) == [
        (1, True, 2, 4, 2, 1, 1, 2),
        (2, False, None, 0, 1, 0, 0, None),
        (4, False, 1, 1, 0, 0, 0, None),
    ]
    first_run = TimingData(
        spark, tmp_path / "first", season.require("lap_feed", "race_rulings")
    )
    assert rows_of(spark.read.parquet(f"{first_run.folder}/open_races.parquet")) == [
        (2,),
        (3,),
    ]
    assert rows_of(
        first_run.clean_laps.filter("driver_id = 1"), "race_id", "lap_time_s"
    ) == [(1, 90), (1, 90.125), (4, 80)]
    assert rows_of(first_run["fcyphases"], "id", "startlap", "endlap") == [
        (1, 1, None),
        (2, None, 7),
    ]
    assert rows_of(
        first_run["starterfields"], "race_id", "driver_id", "team", "status"
    ) == [
        (1, 1, "Red", "DQ"),
        (1, 2, None, "F"),
        (2, 1, "Red", None),
    ]
    archive_finished_races(first_run, tmp_path / "second")
    for name in DATABASE_TABLES:
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/second/{name}.parquet"),
            first_run[name],
            tolerance=0,
        )


def test_archive_raises_on_duplicate_key(season, tmp_path):
    data_with_duplicates = season.with_tables(
        drivers=season["drivers"].union(season["drivers"])
    )
    with pytest.raises(DataCheckError, match="table 'drivers' has the key"):
        archive_finished_races(data_with_duplicates, tmp_path)


@pytest.mark.parametrize("job", [archive_finished_races, repair_laps])
def test_job_rejects_source_folder_as_output(season, job):
    with pytest.raises(ConfigurationError, match="another folder"):
        job(season, f"file:{season.folder}/")
