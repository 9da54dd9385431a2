"""Tests that jobs stay within time and memory limits on archives with many races."""

import math
import re
import sqlite3
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.models import yellow_laps
from lapwise.plans.race_analysis import write_analysis
from lapwise.plans.race_parameters import export_parameters
from lapwise.queries import learned, racing
from lapwise.scaling.sizing import TASK_BYTES_SETTING, sized_shuffles
from lapwise.sources import lap_csv, race_folders, sqlite_writer
from lapwise.sources.workspace import materialize
from tests.support import (
    assert_tables_equal,
    make_drive_laps,
    run_reference_query,
    write_dataset,
)


@pytest.fixture
def small_tasks(spark) -> SparkSession:
    """Return a session with one shuffle partition and a target task size smaller than the test tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(TASK_BYTES_SETTING, "20000")
    return session


def read_file_contents(folder, pattern: str) -> dict[str, bytes]:
    return {path.parent.name: path.read_bytes() for path in folder.glob(pattern)}


def test_initial_analysis_skips_csv_writer_and_matches_rerun(
    spark, odd_folder, tmp_path
):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(DataFrameWriter, "csv")
        write_analysis(TimingData(spark, odd_folder), tmp_path)
    initial_files = read_file_contents(tmp_path, "clean_laps_csv/*/*.csv")
    write_analysis(TimingData(spark, odd_folder), tmp_path)
    assert len(initial_files) > 1 and initial_files == read_file_contents(
        tmp_path, "clean_laps_csv/*/*.csv"
    )


def test_failed_initial_export_leaves_no_partial_output(spark, tmp_path):
    lines_df = spark.range(4, numPartitions=1).selectExpr("id race_id", "'text' line")
    names_df = lines_df.selectExpr("race_id", "string(raise_error('no name')) name")
    with pytest.raises(Exception, match="no name"):
        race_folders.write_race_files(lines_df, names_df, tmp_path, "csv")
    assert not list(tmp_path.iterdir())


def test_sized_shuffles_scales_and_restores_partition_count(small_tasks, odd_folder):
    with sized_shuffles(TimingData(small_tasks, odd_folder).clean_laps):
        assert 1 < int(small_tasks.conf.get("spark.sql.shuffle.partitions")) < 100
    assert small_tasks.conf.get("spark.sql.shuffle.partitions") == "1"


@pytest.mark.parametrize(("given", "within"), [("1g", "40000"), ("1k", "1024")])
def test_sized_shuffles_caps_and_restores_max_partition_bytes(
    small_tasks, given, within
):
    small_tasks.conf.set("spark.sql.files.maxPartitionBytes", given)
    with sized_shuffles(small_tasks.range(1)):
        assert small_tasks.conf.get("spark.sql.files.maxPartitionBytes") == within
    assert small_tasks.conf.get("spark.sql.files.maxPartitionBytes") == given


def test_serialised_table_uses_under_five_bytes_per_lap(spark):
    key_exprs = (
        "id div 1000 race_id",
        "id div 20 % 50 lapno",
        "id % 20 position",
        "2019L file_season",
    )
    laps_df = spark.range(20_000, numPartitions=1).selectExpr(
        *key_exprs, "(90000 + pmod(hash(id), 5000)) / 1000 laptime"
    )
    assert (
        sum(
            len(row.part)
            for row in sqlite_writer._serialise_table("laps", laps_df).collect()
        )
        < 5 * 20_000
    )


def test_serialised_values_round_trip_through_sqlite():
    floats = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -math.inf,
        math.nan,
        None,
    ] * 100
    integers = [2**63 - 1, -(2**63), None] * 200
    strings = ["", None, " é\0\n", "1.50"] * 150
    part = sqlite_writer._serialise_batch(
        pa.record_batch([floats, integers, strings], names=["a", "b", "c"])
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        sqlite_writer._append_parts(
            connection, "CREATE TABLE t (a, b, c);", [{"table_name": "t", "part": part}]
        )
        stored_rows = connection.execute("SELECT * FROM t").fetchall()
    assert stored_rows == [
        (a if a == a else None, b, c) for a, b, c in zip(floats, integers, strings)
    ]


def test_initial_export_matches_rerun_and_does_not_rescan_json(
    spark, odd_folder, tmp_path
):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(DataFrameWriter, "csv")
        replayed_df = export_parameters(spark, odd_folder, tmp_path)
    assert not any(path.endswith(".json") for path in replayed_df.inputFiles())
    initial_files = read_file_contents(tmp_path, "race_parameters/*/*.json")
    export_parameters(spark, odd_folder, tmp_path)
    assert len(initial_files) > 1 and initial_files == read_file_contents(
        tmp_path, "race_parameters/*/*.json"
    )


def test_unrecorded_yellow_phases_scales_partitions_with_input(
    spark, small_tasks, odd_folder
):
    actual_df = learned.unrecorded_yellow_phases(small_tasks, odd_folder)
    assert len(actual_df.inputFiles()) > 1
    assert_tables_equal(
        actual_df, learned.unrecorded_yellow_phases(spark, odd_folder), tolerance=1e-5
    )


def test_yellow_phase_detection_scales_partitions_with_input(
    spark, small_tasks, odd_folder
):
    actual_df = learned.yellow_phase_detection(small_tasks, odd_folder)
    assert len(actual_df.inputFiles()) > 1
    assert_tables_equal(actual_df, learned.yellow_phase_detection(spark, odd_folder))


def test_yellow_phase_detection_bounds_partition_size_as_archive_grows(
    small_tasks, tmp_path, monkeypatch
):
    def materialize_spy(df):
        partition_counts_df = (
            TimingData(small_tasks, folder)["laps"]
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_partition_sizes.append(partition_counts_df.agg(F.max("count")).first()[0])
        return materialize(df)

    max_partition_sizes = []
    monkeypatch.setattr(yellow_laps, "materialize", materialize_spy)
    # Make file splits independent of the core count, as they are in a large archive.
    small_tasks.conf.set("spark.sql.files.minPartitionNum", "1")
    for num_races in (50, 200):
        folder = write_dataset(
            tmp_path / str(num_races),
            laps=[
                lap
                for race_id in range(num_races)
                for lap in make_drive_laps(*[(90,)] * 40, race_id=race_id)
            ],
            races=[{"id": race_id, "season": 2019} for race_id in range(num_races)],
            drivers=[{"id": 1}],
        )
        pq.write_table(
            pq.read_table(f"{folder}/laps.parquet"),
            f"{folder}/laps.parquet",
            row_group_size=100,
        )
        assert (
            learned.yellow_phase_detection(small_tasks, folder).count()
            == num_races * 40
        )
    assert max_partition_sizes[1] <= 1.25 * max_partition_sizes[0]


def test_close_battles_scales_every_shuffle_with_input(small_tasks, odd_folder, capsys):
    battles_df = racing.close_battles(small_tasks, odd_folder)
    battles_df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(partition_counts) == 3 and min(map(int, partition_counts)) > 1
    assert_tables_equal(battles_df, run_reference_query(odd_folder, "close_battles"))


def test_export_file_listing_uses_far_fewer_tasks_than_races(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_races = 40 * sc.defaultParallelism
    lap_csv.write_laps(spark.range(num_races).toDF("race_id"), tmp_path)
    sc.setJobGroup(tmp_path.name, "listing")
    try:
        exported_df = lap_csv.read_laps(spark, tmp_path, ["race_id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert exported_df.count() == num_races
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= num_races / 10
    )
