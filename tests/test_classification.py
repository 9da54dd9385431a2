"""Tests for deriving finishing status and race results from raw timing data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.keys import DRIVE_KEY
from lapwise.operators.classification import classify
from tests.odd_data import START_TIME
from tests.support import rows_of, sample_folder, table, make_timing_data


def make_crossing_message(
    driver_id: int, lapno: int, elapsed_s: int | None, withdrawn: bool = False
) -> dict:
    crossed_at = (
        None if elapsed_s is None else START_TIME + timedelta(seconds=elapsed_s)
    )
    lap_key = {"race_id": 1, "driver_id": driver_id, "lapno": lapno}
    return lap_key | {
        "msg_id": 1000 * driver_id + lapno,
        "crossed_at": crossed_at,
        "withdrawn": withdrawn,
    }


def make_constant_pace_messages(
    driver_id: int, num_laps: int, lap_time_s: int
) -> list[dict]:
    return [
        make_crossing_message(driver_id, lapno, lapno * lap_time_s)
        for lapno in range(1, num_laps + 1)
    ]


def result(
    spark, messages: list[dict], planned_laps: int | None, **tables: list[dict]
) -> DataFrame:
    races = [{"id": 1, "nolapsplanned": planned_laps}]
    return make_timing_data(
        spark, [], lap_feed=messages, races=races, **tables
    ).classification


def test_applies_all_classification_rules_to_finished_race(spark):
    messages = [
        make_crossing_message(1, 20, 1805),
        make_crossing_message(2, 20, 1800),
        make_crossing_message(3, 19, 1830),
        make_crossing_message(4, 19, 1750),
        make_crossing_message(5, 18, None),
        make_crossing_message(6, 9, None),
        make_crossing_message(7, 20, 1802),
        make_crossing_message(8, 1, 90, withdrawn=True),
    ]
    starters = [
        {"race_id": 1, "driver_id": i, "status": "DQ" if i == 7 else None}
        for i in range(2, 10)
    ]
    result_df = result(
        spark, messages, 20, starterfields=[*starters, {"race_id": 2, "driver_id": 1}]
    )
    assert rows_of(
        result_df,
        "resultposition",
        "driver_id",
        "status",
        "basis",
        "is_starter",
        "provisional",
    ) == [
        (1, 2, "F", "took_flag", True, False),
        (2, 1, "F", "took_flag", False, False),
        (3, 4, "DNF", "stopped_early", True, False),
        (4, 3, "F", "took_flag", True, False),
        (5, 5, "F", "distance", True, False),
        (6, 6, "DNF", "distance", True, False),
        (7, 9, "DNF", "no_laps", True, False),
        (8, 7, "DQ", "stewards", True, False),
        (9, 8, "DQ", "laps_struck_out", True, False),
    ]


def test_official_results_depend_only_on_chequered_flag_and_rulings(spark):
    messages = [
        make_crossing_message(1, 20, 1805),
        make_crossing_message(2, 21, 1800),
        make_crossing_message(3, 19, 1800),
        make_crossing_message(3, 20, 1900),
    ]
    messages += [
        make_crossing_message(4, 19, 1750),
        make_crossing_message(5, 19, None),
        make_crossing_message(6, 20, None),
        make_crossing_message(7, 20, 1802),
    ]
    decisions = [(7, "dq"), (1, " DQ"), (2, "DQ"), (2, "Reinstated"), (7, "reınstated")]
    rulings = [
        dict(ruling_id=i, race_id=1, driver_id=driver_id, ruling=ruling)
        for i, (driver_id, ruling) in enumerate(decisions)
    ]
    tables = {
        "race_rulings": rulings * 2,
        "starterfields": [{"race_id": 1, "driver_id": 8, "status": "DQ"}],
    }

    def get_official_results(planned_laps: int) -> DataFrame:
        races = [{"id": 1, "nolapsplanned": planned_laps}]
        return make_timing_data(
            spark, [], lap_feed=messages * 2, races=races, **tables
        ).official_results

    assert rows_of(
        get_official_results(20).where("NOT provisional"),
        "resultposition",
        "driver_id",
        "status",
        "completedlaps",
    ) == [
        *[(1, 2, "F", 21), (2, 1, "F", 20), (3, 6, "F", 20), (4, 4, "DNF", 19)],
        *[(5, 3, "F", 19), (6, 5, "DNF", 19), (7, 8, "DNF", 0), (8, 7, "DQ", 20)],
    ]
    assert rows_of(
        get_official_results(50).where("provisional AND status = 'F'"), "driver_id"
    ) == [(1,), (2,), (3,)]


def test_only_inactive_drivers_are_dnf_mid_race(spark):
    messages = [
        *make_constant_pace_messages(1, 15, 90),
        *make_constant_pace_messages(2, 14, 91),
        *make_constant_pace_messages(3, 9, 90),
        *make_constant_pace_messages(4, 3, 350),
    ]
    assert rows_of(
        result(spark, messages, 50),
        "resultposition",
        "driver_id",
        "status",
        "basis",
        "provisional",
    ) == [
        (1, 1, "F", "running", True),
        (2, 2, "F", "running", True),
        (3, 3, "DNF", "stopped_early", True),
        (4, 4, "F", "running", True),
    ]


def test_race_stoppage_causes_no_dnf_and_unknown_distance_stays_provisional(spark):
    messages = [
        *make_constant_pace_messages(1, 15, 90),
        make_crossing_message(1, 16, 3300),
        *make_constant_pace_messages(2, 15, 91),
    ]
    assert (
        rows_of(result(spark, messages, None), "basis", "provisional")
        == [("running", True)] * 2
    )


def test_ignores_laps_after_chequered_flag(spark):
    messages = [
        *make_constant_pace_messages(1, 50, 90),
        *make_constant_pace_messages(2, 50, 91),
        *make_constant_pace_messages(3, 49, 92),
        *make_constant_pace_messages(4, 10, 90),
    ]
    post_race_messages = [
        make_crossing_message(2, 51, 4641),
        make_crossing_message(3, 50, 4600),
        make_crossing_message(4, 51, 4700),
    ]
    for feed in (messages, messages + post_race_messages):
        assert rows_of(
            result(spark, feed, 50),
            "resultposition",
            "driver_id",
            "status",
            "completedlaps",
        ) == [
            (1, 1, "F", 50),
            (2, 2, "F", 50),
            (3, 3, "F", 49),
            (4, 4, "DNF", 10),
        ]


def test_latest_valid_ruling_takes_precedence(spark):
    decisions = [
        (None, "DISTANCE", 8),
        (None, "DISTANCE", 10),
        (None, "DISTANCE", 0),
        (1, "DQ", None),
        (2, "DQ", None),
        (1, "REINSTATED", None),
        (2, "REINSTATED", None),
        (1, "dq", None),
        (1, "FINE", None),
        (3, "WARNING", None),
        (None, "DQ", None),
        (3, None, None),
    ]
    rulings = [
        {
            "ruling_id": i,
            "race_id": 1,
            "driver_id": driver_id,
            "ruling": ruling,
            "laps": num_laps,
        }
        for i, (driver_id, ruling, num_laps) in enumerate(decisions)
    ]
    messages = [
        message
        for driver_id in (1, 2, 3)
        for message in make_constant_pace_messages(driver_id, 10, 90 + driver_id)
    ]
    result_df = result(spark, messages, 50, race_rulings=rulings[::-1] * 2)
    assert rows_of(
        result_df,
        "resultposition",
        "driver_id",
        "status",
        "completedlaps",
        "provisional",
    ) == [
        (1, 2, "F", 10, False),
        (2, 3, "F", 10, False),
        (3, 1, "DQ", 10, False),
    ]


def test_truncated_feed_does_not_mark_eventual_finishers_as_dnf(spark):
    data = TimingData(spark, sample_folder("sf0.01"))
    cutoffs_df = (
        data.feed_laps.where("lapno = 15")
        .groupBy("race_id")
        .agg(F.min("crossed_at").alias("cut_at"))
    )
    truncated_feed_df = (
        data["lap_feed"]
        .join(cutoffs_df, "race_id")
        .where("crossed_at <= cut_at + INTERVAL 5 SECONDS")
        .drop("cut_at")
    )
    provisional_pdf = data.with_tables(
        lap_feed=truncated_feed_df
    ).classification.toPandas()
    merged_pdf = provisional_pdf.merge(data.classification.toPandas(), on=DRIVE_KEY)
    assert len(merged_pdf) > 100 and merged_pdf.provisional_x.all()
    assert merged_pdf.query("status_x == 'DNF' and status_y == 'F'").empty


def test_replaying_archive_as_feed_closely_matches_official_results(spark):
    data = TimingData(spark, sample_folder("sf0.01"))
    latest_messages_df = data.clean_laps.select(
        *DRIVE_KEY,
        F.col("lap").alias("lapno"),
        F.timestamp_seconds("race_time_s").alias("crossed_at"),
        F.lit(False).alias("withdrawn"),
    )
    masked_starters_df = data["starterfields"].withColumn(
        "status", F.when(F.col("status") == "DQ", "DQ")
    )
    derived_pdf = classify(
        latest_messages_df,
        masked_starters_df,
        data["races"],
        table(spark, "race_rulings", []),
    ).toPandas()
    merged_pdf = derived_pdf.merge(
        data["starterfields"].dropna(subset="status").toPandas(), on=DRIVE_KEY
    )
    assert len(merged_pdf) > 1000
    assert (merged_pdf.status_x == merged_pdf.status_y).mean() >= 0.97
    assert (merged_pdf.resultposition_x == merged_pdf.resultposition_y).mean() >= 0.85
