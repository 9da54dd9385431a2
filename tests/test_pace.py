"""Tests for pace rankings, traces and box plots, using races small enough to verify by hand."""

from pytest import approx

from lapwise.operators import pace
from lapwise.queries.race_pace import driver_trace
from tests.support import (
    column,
    make_drive_laps,
    rows_of,
    make_timing_data,
    write_dataset,
)

TEN_LAPS = make_drive_laps(
    *((time,) for time in (95, 90, 90.5, 91, 94, 110, 89, 89.25, 89.5, 89.75))
)


def test_box_plot_excludes_opening_laps(spark):
    flagged_df = pace.mark_outliers(make_timing_data(spark, TEN_LAPS).clean_laps)
    stat_columns = (
        "laps",
        "whisker_low_s",
        "q1_s",
        "median_s",
        "q3_s",
        "whisker_high_s",
    )
    box_stats = rows_of(pace.lap_time_distribution(flagged_df), *stat_columns)
    assert box_stats == [approx((7, 89, 89.375, 89.75, 92.5, 94))]
    assert rows_of(pace.lap_time_outliers(flagged_df), "lap", "side") == [(6, "slow")]


def test_lap_tagging_deduplicates_overlaps_and_ignores_open_phases(spark):
    spans = [("SC", 3, 4), ("VSC", 4, 5), ("SC", 3, 4), ("SC", 9, None), (None, 7, 7)]
    phases = [
        {"id": i, "race_id": 1, "type": kind, "startlap": start, "endlap": end}
        for i, (kind, start, end) in enumerate(spans)
    ]
    tagged_df = make_timing_data(spark, TEN_LAPS, fcyphases=phases).tagged_laps
    assert column(tagged_df, "fcy_types", "lap") == [
        "",
        "",
        "SC",
        "SC,VSC",
        "VSC",
        "",
        "",
        "",
        "",
        "",
    ]
    assert column(tagged_df.filter("under_fcy"), "lap", "lap") == [3, 4, 5, 7]


def test_means_within_rounding_error_are_ranked_by_driver_code(spark):
    entries = [
        ("90.0000000004", "EEE"),
        ("90.0000000006", "DDD"),
        ("90.0000000012", "CCC"),
        ("90.0000000009", None),
    ]
    entries += [("89", "ZZZ"), ("90.00000001", "AAA")]
    data = make_timing_data(
        spark,
        [
            lap
            for i, (time, _) in enumerate(entries)
            for lap in make_drive_laps((time,), driver_id=i)
        ],
        drivers=[{"id": i, "initials": code} for i, (_, code) in enumerate(entries)],
    )
    ranking_df = pace.fastest_drivers(pace.driver_totals(data.clean_laps))
    assert column(ranking_df, "driver_code", "pace_rank") == [
        "ZZZ",
        "CCC",
        "DDD",
        "EEE",
    ]


def test_identical_drives_are_ranked_by_driver_code(cluster_spark):
    data = make_timing_data(
        cluster_spark,
        [lap for i in range(10, 40) for lap in make_drive_laps((90,), driver_id=i)][
            ::-1
        ],
    )
    assert column(
        pace.fastest_drivers(data.driver_totals), "driver_code", "pace_rank"
    ) == ["D10", "D11", "D12", "D13"]


def test_driver_trace_uses_given_code_or_defaults_to_fastest(spark, tmp_path):
    folder = write_dataset(
        tmp_path,
        laps=make_drive_laps((95,), (95,)) + make_drive_laps((90,), driver_id=2),
        races=[{"id": 1}],
        drivers=[{"id": 1, "initials": "ZOR"}, {"id": 2}],
    )
    assert rows_of(driver_trace(spark, folder), "driver_id", "lap") == [(2, 1)]
    assert rows_of(driver_trace(spark, folder, "ZOR"), "driver_id", "lap") == [
        (1, 1),
        (1, 2),
    ]


def test_fastest_driver_laps_is_empty_for_single_driver(spark):
    laps_df = make_timing_data(spark, TEN_LAPS).clean_laps
    assert pace.fastest_driver_laps(
        laps_df, pace.fastest_drivers(pace.driver_totals(laps_df))
    ).isEmpty()
