"""Tests for job outputs, error handling, failure recovery and idempotency."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import DataCheckError, EmptySelectionError, MissingInputError
from lapwise.operators import timing
from lapwise.plans import (
    lap_archive,
    quarantine,
    race_analysis,
    requests,
    tyre_backtest,
)
from lapwise.plans.amendments import LapStore, ModelStore
from lapwise.plans.backfill import SeasonBackfill
from lapwise.queries.jobs import refresh_amended_races
from lapwise.sources import files, lap_csv
from lapwise.sources.keyed_table import KeyedTable
from lapwise.sources.result_store import read_results
from lapwise.sources.schemas import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_drive_laps,
    run_reference_query,
    count_spark_jobs,
    rows_of,
    table,
    make_timing_data,
    write_dataset,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def read_output_table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def two_races(spark):
    races = [
        {"id": 1, "season": 2019, "location": "Dunmarrow", "date": "2019-03-01"},
        {"id": 2, "season": 2019, "location": "Velmora Marina", "date": "2019-06-01"},
        {"id": 3, "season": 2020, "location": "Velmora Marina", "date": "2020-06-01"},
    ]
    laps = [
        lap
        for race_id in (1, 2)
        for driver_id in (1, 2)
        for lap in make_drive_laps(
            (90 + driver_id, "A3"), (90, "A4"), race_id=race_id, driver_id=driver_id
        )
    ]
    return make_timing_data(spark, laps, races=races)


def test_race_analysis_overwrites_all_output_tables(
    spark, odd_folder, two_races, tmp_path
):
    race_analysis.write_analysis(two_races, tmp_path)
    race_analysis.analyse_races(spark, odd_folder, tmp_path)
    for (
        name
    ) in "fastest_drivers driver_trace fastest_driver_laps lap_time_distribution lap_time_outliers".split():
        assert_tables_equal(
            read_output_table(spark, tmp_path, name),
            run_reference_query(odd_folder, name),
        )
    assert_tables_equal(
        lap_csv.read_laps(spark, tmp_path / lap_csv.EXPORT_FOLDER),
        run_reference_query(odd_folder, "export_clean_laps"),
    )


def test_backtest_overwrites_all_output_tables(spark, odd_folder, two_races, tmp_path):
    high_pit_loss_totals = tyre_backtest.write_backtest(
        two_races.clean_laps, two_races["races"], tmp_path, default_pit_loss_s=30
    )
    assert set(rows_of(high_pit_loss_totals, "diff_s")) == {(30.0,)}
    tyre_backtest.backtest_races(spark, odd_folder, tmp_path)
    for name in ("stint_summary", "stint_models", "actual_vs_predicted"):
        assert_tables_equal(
            read_output_table(spark, tmp_path, name),
            run_reference_query(odd_folder, name),
        )
    assert_tables_equal(
        read_output_table(spark, tmp_path, "backtest_totals"),
        run_reference_query(odd_folder, "backtest"),
    )


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (race_analysis.analyse_races, "fcyphases"),
        (tyre_backtest.backtest_races, "drivers"),
    ],
)
def test_missing_input_table_raises_before_writing_output(
    spark, odd_folder, tmp_path, job, missing
):
    shutil.copytree(
        odd_folder, tmp_path / "in", ignore=shutil.ignore_patterns(f"{missing}.*")
    )
    with pytest.raises(MissingInputError, match=f"table '{missing}' not found"):
        job(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_analyse_race_processes_only_requested_race(spark, two_races, tmp_path, caplog):
    report = requests.analyse_race(two_races, tmp_path)
    assert rows_of(report, "race_id", "pace_rank", "driver_id") == [
        (2, 1, 1),
        (2, 2, 2),
    ]
    assert rows_of(read_results(spark, tmp_path, "race_summary"), "race_tag") == [
        ("Velmora_Marina_2019",)
    ]
    assert "matches" not in caplog.text


def test_backtest_driver_processes_only_requested_drive_and_warns_on_unmatched_pattern(
    spark, two_races, tmp_path, caplog
):
    report = requests.backtest_driver(two_races, tmp_path, 2019, "%Nowhere%", "D2")
    assert rows_of(report, "race_id", "driver_id", "matched", "diff_s") == [
        (1, 2, False, 22.0)
    ]
    assert set(
        rows_of(read_results(spark, tmp_path, "stint_models"), "race_id", "driver_id")
    ) == {(1, 2)}
    assert "no race of 2019 matches '%Nowhere%'" in caplog.text


@pytest.mark.parametrize(
    ("season", "code", "message"),
    [
        (1999, "D1", "season 1999 has no races"),
        (2020, "D1", "race 3 has no usable laps"),
        (2019, "d1", "code 'd1'"),
    ],
)
def test_backtest_driver_raises_descriptive_error_on_empty_selection(
    two_races, tmp_path, season, code, message
):
    with pytest.raises(EmptySelectionError, match=message):
        requests.backtest_driver(two_races, tmp_path / "out", season, "%", code)
    assert not (tmp_path / "out").exists()


def test_rerun_clears_only_requested_race_and_drive_when_their_laps_are_deleted(
    spark, two_races, tmp_path
):
    first_request, second_request = (
        requests.create_single_request(spark, 2019, pattern, "D1")
        for pattern in ("Dun%", "Vel%")
    )
    requests.process_requests(two_races, first_request.union(second_request), tmp_path)
    requests.process_requests(
        two_races.with_tables(laps=two_races["laps"].filter("race_id = 2")),
        first_request,
        tmp_path,
    )
    assert rows_of(requests.summarize_stored_results(spark, tmp_path)) == [
        (2, "Velmora_Marina_2019", 4, 4, 2, 1, 1, 2, 2)
    ]
    assert rows_of(
        read_results(spark, tmp_path, "backtest_totals"), "race_id", "driver_id"
    ) == [(2, 1)]
    assert lap_csv.read_laps(spark, tmp_path / lap_csv.EXPORT_FOLDER).count() == 4


def test_process_requests_stays_under_spark_job_limit_with_existing_output(
    spark, odd_folder, tmp_path
):
    data = TimingData(spark, odd_folder)
    job_counts = [
        count_spark_jobs(
            spark,
            lambda: requests.process_requests(data, data["race_requests"], tmp_path),
        )
        for _ in range(2)
    ]
    assert max(job_counts) < 65


def test_empty_trace_is_logged_and_preserves_existing_traces(
    spark, two_races, tmp_path, caplog
):
    for code, expected_count in [(None, 2), ("nobody", 0)]:
        request = requests.create_single_request(spark, 2019, "%", code)
        assert (
            requests.trace_requests(two_races, request, tmp_path).count()
            == expected_count
        )
    assert caplog.messages == [
        "request 1: no laps were found for the driver 'nobody' in the chosen race of 2019"
    ]
    assert read_results(spark, tmp_path, "requested_traces").count() == 2


def test_exporting_race_without_clean_laps_clears_its_previous_export(
    two_races, tmp_path
):
    race_analysis.export_clean_laps(two_races, tmp_path)
    invalid_laps = (
        two_races["laps"]
        .filter("race_id = 1")
        .withColumn("laptime", F.lit(None).cast("string"))
    )
    exported = race_analysis.export_clean_laps(
        two_races.with_tables(laps=invalid_laps), tmp_path
    )
    assert rows_of(exported.groupBy("race_id").count()) == [(2, 4)]


def test_prepare_archive_overwrites_only_reprocessed_race(spark, odd_folder, tmp_path):
    data = TimingData(spark, odd_folder)
    initial_archive = lap_archive.prepare_archive(data, tmp_path)
    untimed_laps = KeyedTable(spark, tmp_path / "untimed_laps", ["race_id"]).read()
    null_key_messages = KeyedTable(
        spark, tmp_path / "unkeyed_messages", ["msg_id"]
    ).read()
    assert initial_archive.count() + untimed_laps.count() == data.feed_laps.count()
    assert_tables_equal(
        null_key_messages,
        data["lap_feed"].filter("race_id + driver_id + lapno IS NULL").distinct(),
    )

    withdrawn_messages = (
        data["lap_feed"].filter("race_id = 1").withColumn("withdrawn", F.lit(True))
    )
    assert initial_archive.filter("race_id = 1").count() > 0
    updated_archive = lap_archive.prepare_archive(
        data.with_tables(lap_feed=withdrawn_messages), tmp_path
    )
    assert_tables_equal(updated_archive, initial_archive.filter("race_id <> 1"))


def test_prepared_archive_can_be_used_as_laps_table(spark, two_races, tmp_path):
    base_message = {"race_id": 3, "driver_id": 1, "withdrawn": False}
    messages = [
        base_message | {"msg_id": n, "lapno": n, "laptime_ms": 90_000 + 250 * n}
        for n in (1, 2)
    ]
    laps = lap_archive.prepare_archive(
        two_races.with_tables(lap_feed=table(spark, "lap_feed", messages)), tmp_path
    )
    assert rows_of(
        two_races.with_tables(laps=laps).fitted_stints, "base_pace", "deg_rate"
    ) == [(90, 0.25)]


def test_archive_with_duplicate_positions_is_not_written(
    spark, odd_folder, tmp_path, monkeypatch
):
    original_archive_laps = timing.archive_laps
    monkeypatch.setattr(
        timing,
        "archive_laps",
        lambda *tables: original_archive_laps(*tables).withColumn("position", F.lit(1)),
    )
    with pytest.raises(DataCheckError, match="position 1 twice"):
        lap_archive.prepare_archive(TimingData(spark, odd_folder), tmp_path)
    assert not KeyedTable(spark, tmp_path / "laps", ["race_id"]).exists()


def test_quarantine_preserves_all_columns_and_detects_row_count_mismatch(
    spark, odd_folder, tmp_path, monkeypatch
):
    data = TimingData(spark, odd_folder)
    assert quarantine.quarantine_laps(data, tmp_path).columns == [
        *SCHEMAS["laps"].names,
        "reason",
    ]
    original_rejected_laps = quarantine.rejected_laps
    monkeypatch.setattr(
        quarantine,
        "rejected_laps",
        lambda *tables: original_rejected_laps(*tables).filter("lapno > 0"),
    )
    with pytest.raises(DataCheckError, match="do not add up"):
        quarantine.quarantine_laps(data, tmp_path)


@pytest.mark.parametrize("batches", [(0, 1, 2, 0), (2, 1, 0)])
def test_amendment_merge_is_order_independent_and_recovers_from_failure(
    spark, odd_folder, tmp_path, monkeypatch, batches
):
    data = TimingData(spark, odd_folder)
    store = LapStore(spark, tmp_path)
    amendments = data["lap_amendments"]
    store.initialise(data["laps"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "publish_text", stop)
        store.merge(amendments)

    for batch in batches:
        store = LapStore(spark, tmp_path)
        store.initialise(data["laps"])
        store.merge(amendments.filter(F.col("amend_id") % 3 == batch))

    expected = run_reference_query(odd_folder, "apply_lap_amendments")
    assert store.laps().columns == [*SCHEMAS["laps"].names, "amend_id"]
    assert_tables_equal(store.laps().select(*expected.column_names), expected)
    invalid_amendments = amendments.filter(
        "op IS NULL OR op = 'u' OR race_id + lapno + position IS NULL"
    ).distinct()
    assert_tables_equal(store.quarantine.read().drop("reason"), invalid_amendments)


def test_incremental_model_refresh_matches_full_refit_on_amended_laps(
    spark, odd_folder
):
    amended_laps = make_arrow_table(
        "laps", run_reference_query(odd_folder, "apply_lap_amendments").to_pylist()
    )
    expected = run_reference_query(
        odd_folder, "stint_models", laps=amended_laps
    ).drop_columns(["fit_laps", "is_last"])
    amended_race_ids = set(
        run_reference_query(odd_folder, "latest_amendments")["race_id"].to_pylist()
    )
    refreshed_flags = [
        race_id in amended_race_ids for race_id in expected["race_id"].to_pylist()
    ]
    assert set(refreshed_flags) == {True, False}
    assert_tables_equal(
        refresh_amended_races(spark, odd_folder),
        expected.append_column("refreshed", [refreshed_flags]),
    )


def test_model_refresh_removes_race_with_no_laps_and_is_idempotent(
    spark, two_races, tmp_path
):
    store = ModelStore(spark, tmp_path)
    store.initialise(two_races)
    deletion = table(
        spark,
        "lap_amendments",
        [{"amend_id": 1, "op": "D", "race_id": 1, "lapno": 1, "position": 1}],
    )
    for _ in range(2):
        store.refresh(
            two_races.with_tables(laps=two_races["laps"].filter("race_id <> 1")),
            deletion,
        )
        assert rows_of(store.models().groupBy("race_id", "refreshed").count()) == [
            (2, False, 4)
        ]


def test_backfill_skips_completed_seasons_and_overwrites_incomplete_partition(
    spark, tmp_path, monkeypatch
):
    source = write_dataset(
        tmp_path / "in",
        laps=[
            lap
            for race_id in range(3)
            for lap in make_drive_laps((90,), (91 + race_id,), race_id=race_id)
        ],
        races=[
            {"id": 0, "season": None},
            {"id": 1, "season": 2018},
            {"id": 2, "season": 2017},
        ],
        drivers=[{"id": 1}],
    )
    data = TimingData(spark, source)
    totals_path = tmp_path / "out" / "backtest_totals.parquet"
    backfill = SeasonBackfill(data, tmp_path / "out")
    assert backfill.run(max_seasons=1) == [2017]
    monkeypatch.setattr(backfill, "record", stop)
    with pytest.raises(SimulatedJobFailure):
        backfill.run()
    completed_partition_files = set((totals_path / "season=2017").iterdir())
    assert pq.read_table(totals_path / "season=2018").num_rows == 1
    assert rows_of(backfill.summary(), "season") == [(2017,)]

    restarted = SeasonBackfill(data, tmp_path / "out")
    assert restarted.run() == [2018, None]
    assert restarted.run() == []
    assert set((totals_path / "season=2017").iterdir()) == completed_partition_files
    assert_tables_equal(
        restarted.totals().drop("season"), run_reference_query(source, "backtest")
    )
