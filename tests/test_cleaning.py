"""Tests for parsing, lap cleaning and race selection. All corrupted values are synthetic."""

import math
import re
import sqlite3
from contextlib import closing

from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.functions.numbers import parse_number
from lapwise.functions.text import matches_pattern
from lapwise.operators import laps, races
from lapwise.sources.constants import create_literal_df
from tests.support import column, make_drive_laps, rows_of, table, make_timing_data

property_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
locations = st.text("aAéÉ🏁\\.\n$", max_size=3)
patterns = st.text("%_aAé🏁\\.$", min_size=1, max_size=4)


def test_keeps_only_finite_positive_decimal_lap_times(spark):
    valid_times = ["91.5", "9.15e1", " 91.5\t", "+91.5", "091.50"]
    invalid_times = [
        None,
        "",
        "0",
        "-1",
        "abc",
        "1:31.5",
        "91,5",
        "91.5d",
        "0x1p6",
        "inf",
        "NaN",
        "1e999",
        "９１",
        "91\x01",
    ]
    clean_df = make_timing_data(
        spark, make_drive_laps(*((text,) for text in valid_times + invalid_times))
    ).clean_laps
    assert rows_of(clean_df, "lap", "lap_time_s") == [
        (lap, 91.5) for lap in range(1, len(valid_times) + 1)
    ]


def test_flags_pit_stop_only_for_positive_duration(spark):
    raw_laps = make_drive_laps(
        *((90, "A3", 1, duration) for duration in (None, math.nan, 0.0, -1.0, 21.0))
    )
    assert rows_of(
        make_timing_data(spark, raw_laps).clean_laps, "lap", "is_pit", "pitstopduration"
    ) == [
        (1, False, None),
        (2, False, None),
        (3, False, 0.0),
        (4, False, -1.0),
        (5, True, 21.0),
    ]


def test_fills_missing_compounds_and_sets_invalid_tyre_ages_to_null(spark):
    clean_df = make_timing_data(
        spark, make_drive_laps((90, None, "abc"), (90, " a3", "4"))
    ).clean_laps
    assert rows_of(clean_df, "lap", "compound", "tireage", "nextcompound") == [
        (1, "UNK", None, ""),
        (2, " a3", 4.0, ""),
    ]


def test_casts_string_join_keys_to_integers_and_leaves_invalid_keys_unmatched(spark):
    string_keys_df = create_literal_df(
        spark, [("1", " 7"), ("1", "seven")], "race_id string, driver_id string"
    )
    starters_df = table(
        spark, "starterfields", [{"race_id": 1, "driver_id": 7, "gridposition": 3}]
    )
    assert rows_of(
        laps.laps_with_grid(string_keys_df, starters_df), "driver_id", "gridposition"
    ) == [(None, None), (7, 3)]


def test_filters_laps_by_race_and_driver(spark):
    data = make_timing_data(
        spark,
        make_drive_laps((90,))
        + make_drive_laps((91,), race_id=2)
        + make_drive_laps((92,), race_id=2, driver_id=2),
    )
    assert rows_of(laps.race_laps(data["laps"], [2]), "laptime") == [("91",), ("92",)]
    assert rows_of(laps.filter_laps_by_driver(data.clean_laps, "D1"), "lap_time_s") == [
        (90.0,),
        (91.0,),
    ]
    assert laps.filter_laps_by_driver(data.clean_laps, "d1").isEmpty()


def test_sorts_laps_by_driver_code_then_lap(spark):
    drivers = [{"id": 1, "initials": "ZOR"}, {"id": 2, "initials": "ABE"}]
    data = make_timing_data(
        spark,
        (make_drive_laps((90,), (90,)) + make_drive_laps((90,), (90,), driver_id=2))[
            ::-1
        ],
        drivers=drivers,
    )
    sorted_laps = [
        (row.driver_code, row.lap) for row in laps.sort_laps(data.clean_laps).collect()
    ]
    assert sorted_laps == [("ABE", 1), ("ABE", 2), ("ZOR", 1), ("ZOR", 2)]


@property_settings
@given(
    st.lists(
        st.text("0019.eE+- \t\x0b\x00dfxp", max_size=6), min_size=150, max_size=300
    )
)
def test_parse_number_matches_python_float_for_plain_decimals(spark, texts):
    def parse_with_python(text: str) -> float | None:
        is_decimal = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    parsed_df = create_literal_df(
        spark, [(text,) for text in texts], "text string"
    ).select("text", parse_number("text"))
    assert dict(parsed_df.collect()) == {
        text: parse_with_python(text) for text in texts
    }


@property_settings
@given(st.lists(st.tuples(locations, patterns), min_size=150))
def test_matches_pattern_agrees_with_sqlite_like(spark, pairs):
    df = create_literal_df(spark, pairs, "text string, pattern string")
    with closing(sqlite3.connect(":memory:")) as connection:
        for text, pattern, matched in df.withColumn(
            "matched", matches_pattern("text", "pattern")
        ).collect():
            assert matched == bool(
                connection.execute("SELECT ? LIKE ?", (text, pattern)).fetchone()[0]
            )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_literal_df(
        spark, [("a" * 3000, "%a" * 30 + "%b")], "text string, pattern string"
    )
    assert df.filter(matches_pattern("text", "pattern")).isEmpty()


CALENDAR = [
    {"id": 3, "season": 2019, "location": "Dunmarrow", "date": "2019-03-01"},
    {"id": 2, "season": 2019, "location": "Marina Sound", "date": "2019-06-01"},
    {"id": 1, "season": 2019, "location": "OstrelMarina", "date": "2019-12-01"},
    {"id": 4, "season": 2018, "location": "Dunmarrow", "date": "2018-03-01"},
]


def test_pick_race_returns_earliest_match_or_falls_back_to_first_race(spark):
    criteria = [
        (2019, "%Marina%"),
        (2019, "%ostrelmarina%"),
        (2019, "%Nowhere%"),
        (2019, ""),
        (2019, None),
        (2020, "%"),
    ]
    request_rows = [(i, *request) for i, request in enumerate(criteria)]
    requests_df = create_literal_df(
        spark, request_rows, "n int, season long, location_like string"
    )
    result_df = races.pick_race(requests_df, table(spark, "races", CALENDAR))
    assert column(result_df, "race_id", "n") == [2, 1, 3, 3, 3, None]
    assert column(result_df, "matched", "n") == [True, True, False, False, False, False]


def test_lists_seasons_and_races_chronologically(spark):
    races_df = table(spark, "races", CALENDAR)
    assert [row.season for row in races.seasons(races_df).collect()] == [2018, 2019]
    assert [row.race_id for row in races.season_races(races_df, 2019).collect()] == [
        3,
        2,
        1,
    ]
