"""End-to-end CLI tests covering arguments, output files and exit codes."""

import pytest

from lapwise.cli import main
from lapwise.sources import lap_csv
from lapwise.sources.result_store import read_results
from tests.odd_data import START_TIME
from tests.support import make_drive_laps, rows_of, write_dataset


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    lap_key = {"race_id": 1, "driver_id": 1, "lapno": 1}
    return write_dataset(
        tmp_path_factory.mktemp("source"),
        laps=make_drive_laps((90, "A3"), (91, "A4")),
        races=[{"id": 1, "season": 2019, "location": "Velmora Marina"}],
        drivers=[{"id": 1, "initials": "ZOR"}],
        lap_feed=[
            lap_key
            | {
                "msg_id": 1,
                "laptime_ms": 87_654,
                "withdrawn": False,
                "received_at": START_TIME,
            }
        ],
        lap_amendments=[
            lap_key | {"amend_id": 1, "op": "U", "position": 1, "laptime": "77.25"}
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "created", "shown"),
    [
        (
            ["backtest-driver", "--code", "ZOR", "--pit-loss", "19.5"],
            "stint_models",
            "19.5",
        ),
        (["trace", "--code", "ZOR"], "driver_trace.parquet", "ZOR"),
        (["export"], "race=1_Velmora_Marina_2019", "Velmora Marina"),
        (
            ["serve", "--season", "2019", "--code", "ZOR"],
            "backtest_totals",
            "Velmora_Marina_2019",
        ),
        (["repair"], "repair_log.parquet", "old_laptime"),
        (
            ["recommend", "--pit-loss", "19.5"],
            "recommended_stints.parquet",
            "stint_laps",
        ),
        (["amend"], "stint_models", "77.25"),
        (["live", "--view", "current-laps"], "checkpoint", "87654"),
        (["query", "--name", "race_tag"], "race_tag.parquet", "Velmora_Marina_2019"),
    ],
)
def test_command_writes_output_and_prints_result(
    spark, source, tmp_path, capsys, arguments, created, shown
):
    assert main([*arguments, source, str(tmp_path)], spark) == 0
    assert (tmp_path / created).is_dir()
    assert shown in capsys.readouterr().out


@pytest.fixture(scope="module")
def two_races(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("two-races"),
        laps=[
            *make_drive_laps((90,), race_id=1),
            *make_drive_laps((80,), race_id=2),
            *make_drive_laps((81,), race_id=2, driver_id=2),
        ],
        races=[
            {"id": 1, "season": 2018, "location": "Dunmarrow"},
            {"id": 2, "season": 2018, "location": "Yelabry"},
        ],
        drivers=[{"id": 1, "initials": "ZOR"}, {"id": 2, "initials": "ABE"}],
    )


def test_trace_filters_to_requested_driver_and_race(spark, two_races, tmp_path):
    filter_args = ["--season", "2018", "--location", "yel%", "--code", "ZOR"]
    assert main(["trace", two_races, str(tmp_path), *filter_args], spark) == 0
    assert rows_of(
        read_results(spark, tmp_path, "requested_traces"), "race_id", "lap_time_s"
    ) == [(2, 80)]


def test_compaction_preserves_previews_and_exports_of_races_in_same_folder(
    spark, two_races, tmp_path, capsys
):
    for location in ("Dun%", "Yel%"):
        assert (
            main(
                [
                    "analyse-race",
                    two_races,
                    str(tmp_path),
                    "--season",
                    "2018",
                    "--location",
                    location,
                ],
                spark,
            )
            == 0
        )
    assert main(["compact", str(tmp_path)], spark) == 0
    assert f"{tmp_path}/lap_preview/data/" in capsys.readouterr().out
    previews = rows_of(
        read_results(spark, tmp_path, "lap_preview"), "race_id", "row_no", "driver_code"
    )
    assert previews == [(1, 1, "ZOR"), (2, 1, "ABE"), (2, 2, "ZOR")]
    assert lap_csv.read_laps(spark, tmp_path / lap_csv.EXPORT_FOLDER).count() == 3


def test_failure_prints_one_line_error_and_returns_nonzero_exit_code(
    spark, source, tmp_path, capsys
):
    assert main(["analyse-race", source, str(tmp_path), "--season", "1999"], spark) == 1
    assert capsys.readouterr().err == "lapwise: season 1999 has no races\n"


def test_query_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "tyre_cliffs" in capsys.readouterr().out
