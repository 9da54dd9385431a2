"""Tests for the race parameter JSON documents exported for simulators."""

import json
import math
from pathlib import Path

import pytest

from lapwise import cli
from lapwise.plans.race_parameters import export_parameters, replay_documents
from lapwise.queries.replay import backtest
from tests.support import (
    assert_tables_equal,
    make_drive_laps,
    rows_of,
    sample_folder,
    write_dataset,
)

EDGE_CASE_TEXT = ' "Größe" \\ 😀,\r\n\x01\x02]} '


def documents(output: Path) -> dict[int, dict]:
    parsed_documents = [
        json.loads(path.read_text(encoding="utf-8"))
        for path in output.glob("race_parameters/*/*.json")
    ]
    assert len(parsed_documents) == len(list(output.glob("race_parameters/race_id=*")))
    return {document["race_id"]: document for document in parsed_documents}


def test_export_writes_valid_json_with_ordered_lists_and_nulls(cluster_spark, tmp_path):
    source = write_dataset(
        tmp_path / "tables",
        laps=[
            *make_drive_laps((95,), driver_id=10),
            *make_drive_laps((90, "A1"), (91, "A1"), (92, EDGE_CASE_TEXT), driver_id=2),
        ],
        races=[
            {
                "id": 1,
                "season": 2019,
                "location": EDGE_CASE_TEXT,
                "nolapsplanned": 3,
                "tracklength": math.inf,
            },
            {"id": 5},
        ],
        drivers=[{"id": 2}, {"id": 10}],
        starterfields=[
            {
                "race_id": 1,
                "driver_id": 2,
                "team": EDGE_CASE_TEXT,
                "gridposition": 0,
                "status": "F",
            }
        ],
        qualifyings=[
            {
                "race_id": 1,
                "position": 1,
                "driver_id": 2,
                "q1laptime": 0.1 + 0.2,
                "q2laptime": math.nan,
            }
        ],
        retirements=[{"season": 2019, "driver_id": 2, "accidents": 2}],
        fcyphases=[
            {
                "id": phase_id,
                "race_id": 1,
                "startracetime": start,
                "endracetime": start + 10.0,
                "type": kind,
            }
            for phase_id, (start, kind) in enumerate(
                [(100.0, "VSC"), (105.0, "SC"), (20.0, None)]
            )
        ],
    )
    replayed_df = export_parameters(
        cluster_spark, source, tmp_path, default_pit_loss_s=30
    )

    def make_stint(*values) -> dict:
        return dict(
            zip(["compound", "total_laps", "base_pace", "deg_rate", "pit_loss"], values)
        )

    driver_attrs = {
        "team": EDGE_CASE_TEXT,
        "gridposition": 0,
        "best_quali_s": 0.1 + 0.2,
        "accident_rate": 2,
        "failure_rate": None,
    }
    assert list(documents(tmp_path).values()) == [
        {
            "race_id": 1,
            "location": EDGE_CASE_TEXT,
            "nolapsplanned": 3,
            "tracklength": None,
        }
        | {
            "periods": [
                {"start_s": 20, "end_s": 30, "types": ""},
                {"start_s": 100, "end_s": 115, "types": "SC,VSC"},
            ]
        }
        | {
            "drivers": [
                {
                    "driver_id": 2,
                    **driver_attrs,
                    "stints": [
                        make_stint("A1", 2, 89, 1, 30),
                        make_stint(EDGE_CASE_TEXT, 1, 92, 0, None),
                    ],
                },
                {
                    "driver_id": 10,
                    **dict.fromkeys(driver_attrs),
                    "stints": [make_stint("A3", 1, 95, 0, None)],
                },
            ]
        }
    ]
    assert rows_of(
        replayed_df,
        "driver_id",
        "location",
        "team",
        "periods",
        "compounds",
        "pred_total_s",
    ) == [
        (
            2,
            EDGE_CASE_TEXT,
            EDGE_CASE_TEXT,
            2,
            ["A1", EDGE_CASE_TEXT],
            89 + 90 + 30 + 92,
        ),
        (10, EDGE_CASE_TEXT, None, 2, ["A3"], 95),
    ]


def test_reexport_overwrites_or_empties_only_selected_races(spark, tmp_path):
    def write_source(name: str, *lap_times) -> str:
        laps = [
            lap
            for race_id, time in enumerate(lap_times)
            for lap in make_drive_laps((time,), race_id=race_id)
        ]
        return write_dataset(
            tmp_path / name,
            laps=laps,
            races=[{"id": i} for i in range(3)],
            drivers=[{"id": 1}],
        )

    export_parameters(spark, write_source("first", 90, 91, 92), tmp_path)
    updated_source = write_source("next", 80, 81, "junk")
    assert (
        cli.main(
            ["export-parameters", updated_source, str(tmp_path), "--races", "1", "2"],
            spark,
        )
        == 0
    )
    paces = {
        race_id: [driver["stints"][0]["base_pace"] for driver in race["drivers"]]
        for race_id, race in documents(tmp_path).items()
    }
    assert paces == {0: [90], 1: [81], 2: []}


def test_replay_raises_on_malformed_document(spark, tmp_path):
    # This malformed document is synthetic test data.
    (tmp_path / "race_id=1").mkdir()
    (tmp_path / "race_id=1/race.json").write_text(
        '{"race_id":1,"periods":[],"drivers":[\n {"driver_id":"one"}]}\n'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        replay_documents(spark, tmp_path).collect()


def test_replayed_documents_match_backtest_totals(spark, tmp_path):
    folder = sample_folder("sf0.001")
    columns = ("race_id", "driver_id", "pred_total_s")
    assert_tables_equal(
        export_parameters(spark, folder, tmp_path).select(*columns),
        backtest(spark, folder).select(*columns),
    )
