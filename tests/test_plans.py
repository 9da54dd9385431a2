"""Tests for the physical plan properties that let queries scale to large tables."""

import re
import shutil

import pytest
from pyspark.sql import DataFrame

from lapwise.dataset import TimingData
from lapwise.operators import audits
from lapwise.plans.backfill import SeasonBackfill
from lapwise.plans.race_analysis import write_analysis
from lapwise.queries import catalogue
from lapwise.scaling.joins import join_summary
from lapwise.sources.constants import create_literal_df
from lapwise.sources.parquet import write_bucketed_laps
from tests.support import assert_tables_equal, run_reference_query

QUERIES = catalogue()
PER_DRIVE_QUERIES = [
    "backtest",
    "actual_vs_predicted",
    "pit_loss_estimates",
    "lap_time_distribution",
    "holdout_backtest",
    "tyre_cliffs",
    "best_pit_lap",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_plan_above_lap_scan(plan: str) -> str:
    return plan[: re.search(r"FileScan parquet \S*\[[^\]]*laptime", plan).start()]


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", PER_DRIVE_QUERIES)
def test_per_drive_queries_use_one_shuffle_and_no_python_udfs(
    spark, odd_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_folder))
    assert extract_shuffle_keys(plan) == ["race_id, driver_id"]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_laps_are_shuffled_once_by_drive_without_broadcast_joins(
    cluster_spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["backtest"](cluster_spark, odd_folder))
    assert extract_shuffle_keys(get_plan_above_lap_scan(plan)) == ["race_id, driver_id"]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("name", ["fastest_drivers", "lap_preview"])
def test_top_n_per_race_applies_limit_before_shuffle(spark, odd_folder, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, odd_folder))
    )


def test_rejected_laps_avoids_shuffle_with_few_unmatched_drives(
    spark, odd_folder, plan_of, monkeypatch
):
    tables = TimingData(spark, odd_folder).require("laps", "races", "drivers")
    expected_df = audits.rejected_laps(**tables)
    monkeypatch.setattr(audits, "fits_in_broadcast", lambda lookup: False)
    rejected_df = audits.rejected_laps(**tables)
    assert extract_shuffle_keys(plan_of(rejected_df)) == []
    assert_tables_equal(rejected_df, expected_df)


def test_scans_prune_unused_columns(spark, odd_folder, plan_of):
    scans = re.findall(
        r"FileScan parquet \[([^\]]*)\]",
        plan_of(QUERIES["fastest_drivers"](spark, odd_folder)),
    )
    assert {re.sub(r"#\d+L?", "", scan) for scan in scans} == {
        "race_id,driver_id,laptime",
        "id",
        "id,initials",
    }


def test_race_filter_is_pushed_down_to_scan(spark, odd_folder, plan_of):
    filtered_data = TimingData(spark, odd_folder).only_races(
        create_literal_df(spark, [(2,), (5,)], "race_id long")
    )
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(race_id, \[2,5\]\)",
        plan_of(filtered_data.clean_laps),
    )


def test_partial_aggregation_precedes_shuffle_without_broadcast_joins(
    cluster_spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["fastest_drivers"](cluster_spark, odd_folder))
    assert "partial_avg" in get_plan_above_lap_scan(plan).rpartition("Exchange")[2]


def test_join_summary_splits_skewed_partitions(cluster_spark, plan_of):
    session = cluster_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS race_id"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("race_id").count(), "race_id")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_backtest_on_bucketed_laps_matches_reference_without_shuffle(
    spark, cluster_spark, odd_folder, tmp_path, plan_of
):
    folder = shutil.copytree(
        odd_folder, tmp_path / "d'Orvenne 100%", ignore=shutil.ignore_patterns("laps.*")
    )
    for num_buckets in (3, 5):
        write_bucketed_laps(TimingData(spark, odd_folder)["laps"], folder, num_buckets)
    assert not spark.catalog.listTables()

    for session in (spark, cluster_spark):
        totals_df = QUERIES["backtest"](session, folder)
        assert extract_shuffle_keys(get_plan_above_lap_scan(plan_of(totals_df))) == []
        assert_tables_equal(totals_df, run_reference_query(odd_folder, "backtest"))


def test_yellow_phase_join_avoids_shuffling_laps_by_race(
    cluster_spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["fcy_lap_progress"](cluster_spark, odd_folder))
    assert extract_shuffle_keys(get_plan_above_lap_scan(plan)) == [
        "race_id, driver_id",
        "race_id, driver_id, lapno",
    ]


def test_staging_is_skipped_without_oversized_groups(spark, odd_folder):
    assert [
        path.rpartition("/")[2]
        for path in QUERIES["race_gaps"](spark, odd_folder).inputFiles()
    ] == ["lap_feed.parquet"]


@pytest.mark.parametrize(
    "job", [write_analysis, lambda data, output: SeasonBackfill(data, output).run()]
)
def test_job_scans_laps_once(spark, odd_folder, tmp_path, job):
    data = TimingData(spark, odd_folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(
        data.with_tables(laps=data["laps"].mapInArrow(count_rows, data["laps"].schema)),
        tmp_path,
    )
    assert rows_read.value == data["laps"].count()
