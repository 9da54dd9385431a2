"""Tests for SQLite, CSV, keyed tables and the shared folder. All corrupt files and values are synthetic."""

import csv
import math
import sqlite3
from contextlib import ExitStack, closing
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import ConfigurationError, MissingInputError
from lapwise.plans.ingest import profile_columns, ingest_database
from lapwise.session import run_concurrently
from lapwise.sources import files, lap_csv, sqlite, workspace
from lapwise.sources.constants import create_literal_df
from lapwise.sources.keyed_table import KeyedTable
from lapwise.sources.schemas import DATABASE_TABLES, SCHEMAS
from tests import odd_data
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_drive_laps,
    count_spark_jobs,
    rows_of,
    make_timing_data,
)


def write_database(path: Path, tables: dict[str, list[dict]], script: str = "") -> str:
    with closing(sqlite3.connect(path)) as connection:
        for name, rows in tables.items():
            columns = SCHEMAS[name].names
            connection.execute(
                f"CREATE TABLE {name} ({', '.join(f'[{column}]' for column in columns)})"
            )
            insert_sql = f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})"
            connection.executemany(
                insert_sql, ([row.get(column) for column in columns] for row in rows)
            )
        connection.executescript(script)
    return str(path)


def test_ingest_writes_each_row_once_across_source_files_and_reruns(spark, tmp_path):
    tables = odd_data.tables(seed=11)
    tables["drivers"].append(
        {"id": 2**63 - 1, "initials": "nul\0inside", "name": "x" * 30_000}
    )
    tables["retirements"] = []
    paths = [
        write_database(
            tmp_path / f"part {i} #?.sqlite",
            {name: tables[name][i::3] for name in DATABASE_TABLES},
        )
        for i in range(3)
    ]
    original_bytes = [Path(path).read_bytes() for path in paths]

    ingest_database(spark, paths[:1], tmp_path / "out", lap_buckets=2)
    ingested_tables = ingest_database(spark, [*paths, paths[0]], tmp_path / "out")

    for name in DATABASE_TABLES:
        expected = [
            {key: None if value != value else value for key, value in row.items()}
            for row in tables[name]
        ]
        assert_tables_equal(
            TimingData(spark, tmp_path / "out")[name],
            make_arrow_table(name, expected),
            tolerance=0,
        )
    assert [Path(path).read_bytes() for path in paths] == original_bytes
    profile = {row[:2]: row[2:] for row in rows_of(profile_columns(ingested_tables))}
    assert len(profile) == 62
    assert profile["retirements", "season"] == (0, 0, 0)
    assert profile["drivers", "carno"] == (
        len(tables["drivers"]),
        len(tables["drivers"]),
        0,
    )
    assert profile["drivers", "initials"][2] == len(
        {row["initials"] for row in tables["drivers"]} - {None}
    )


def test_ingest_reads_files_and_folders_from_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.timing.link./store", tmp_path.as_uri()
    )
    (tmp_path / "older").mkdir()
    for i, name in enumerate(
        ["older/a.sqlite", "older/b.sqlite", "new [1].sqlite", "mounted.sqlite"]
    ):
        tables = dict.fromkeys(DATABASE_TABLES, []) | {"drivers": [{"id": i}]}
        write_database(tmp_path / name, tables, "PRAGMA journal_mode = WAL" * (i % 2))
    paths = [
        "viewfs://timing/store/older",
        "viewfs://timing/store/new [1].sqlite",
        tmp_path / "mounted.sqlite",
    ]
    ingested_tables = ingest_database(spark, paths, "viewfs://timing/store/out")
    assert rows_of(ingested_tables["drivers"], "id") == [(0,), (1,), (2,), (3,)]
    with pytest.raises(MissingInputError, match="absent: file not found"):
        sqlite.read_database(spark, ["viewfs://timing/store/absent"])


@pytest.mark.parametrize(
    "layout",
    ["(id INTEGER PRIMARY KEY, {})", "(id INTEGER PRIMARY KEY, {}) WITHOUT ROWID"],
)
def test_read_database_returns_all_rows_across_splits(spark, tmp_path, layout):
    ids = [-(2**63), *range(-3, 40), 2**63 - 1]
    script = f"CREATE TABLE drivers {layout.format('carno, initials, name')};"
    script += "".join(
        f"INSERT INTO drivers (id) VALUES ({driver_id});" for driver_id in ids
    )
    path = write_database(tmp_path / "db.sqlite", {}, script)
    drivers_df = sqlite.read_database(spark, [path], ["drivers"], rows_per_split=7)[
        "drivers"
    ]
    assert rows_of(drivers_df, "id") == [(driver_id,) for driver_id in ids]


@pytest.mark.parametrize(
    ("layout", "sizes"),
    [
        ("TABLE drivers (id INTEGER PRIMARY KEY, name)", [7, 7, 7, 2]),
        ("TABLE drivers (id, name, rowid)", [7, 7, 7, 2]),
        (
            "TABLE drivers (id, name, PRIMARY KEY (name, id DESC)) WITHOUT ROWID",
            [7, 7, 7, 2],
        ),
        ("VIEW drivers AS SELECT * FROM entered", [23]),
    ],
)
def test_splits_are_balanced_for_any_key_layout(layout, sizes):
    ids = [-(2**63), *range(21), 2**63 - 1]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"CREATE TABLE entered (id, name); CREATE {layout}")
        insert_sql = f"INSERT INTO {'entered' if layout.startswith('VIEW') else 'drivers'} (id, name) VALUES (?, ?)"
        connection.executemany(
            insert_sql,
            [(driver_id, [1.5, "a\0b", b"\xff"][driver_id % 3]) for driver_id in ids],
        )
        key_ranges = sqlite._compute_key_ranges(connection, "drivers", 7)
        splits = [
            key_range.select(connection, "id", "drivers").fetchall()
            for key_range in key_ranges
        ]
    assert list(map(len, splits)) == sizes
    assert sorted(driver_id for split in splits for (driver_id,) in split) == ids


def test_loosely_typed_values_are_cast_to_schema_type_or_null(spark, tmp_path):
    laps = [
        {
            "race_id": "12",
            "lapno": 1.0,
            "driver_id": "12x",
            "laptime": 91.5,
            "tireage": 3,
            "gap": "1.5",
            "interval": 2,
        },
        {
            "race_id": 13,
            "lapno": 1.5,
            "driver_id": "",
            "laptime": "junk",
            "gap": "n/a",
            "interval": math.inf,
        },
    ]
    laps_df = sqlite.read_database(
        spark, [write_database(tmp_path / "db.sqlite", {"laps": laps})], ["laps"]
    )["laps"]
    assert rows_of(
        laps_df,
        "race_id",
        "lapno",
        "driver_id",
        "laptime",
        "tireage",
        "gap",
        "interval",
    ) == [
        (12, 1, None, "91.5", "3", 1.5, 2.0),
        (13, None, None, "junk", None, None, math.inf),
    ]


def test_ingest_reports_each_invalid_source_and_writes_nothing(spark, tmp_path):
    (tmp_path / "text.sqlite").write_text("not a database, " * 100)
    paths = [
        tmp_path / "absent.sqlite",
        tmp_path / "text.sqlite",
        write_database(tmp_path / "partial.sqlite", {"drivers": []}),
        write_database(
            tmp_path / "narrow.sqlite", {}, "CREATE TABLE drivers (id, name)"
        ),
    ]
    with pytest.raises(MissingInputError) as exc_info:
        ingest_database(spark, paths, tmp_path / "out")
    for message in (
        "absent.sqlite: file not found",
        "not a database",
        "table 'races' not found",
        "carno, initials",
    ):
        assert message in str(exc_info.value)
    assert not (tmp_path / "out").exists() and not (tmp_path / "absent.sqlite").exists()


def test_export_preserves_sort_order_across_csv_part_files(cluster_spark, tmp_path):
    codes = [None, "b", "B", "é", "B", "A"]
    data = make_timing_data(
        cluster_spark,
        [
            lap
            for i in range(len(codes))
            for lap in make_drive_laps(*[(90,)] * 12, driver_id=i)
        ][::-1],
        drivers=[
            {"id": i, "initials": code, "name": 'Al "Ace",\nRoe '}
            for i, code in enumerate(codes)
        ],
    )
    lap_csv.write_laps(data.clean_laps, tmp_path)

    part_paths, rows = sorted((tmp_path / "race=1_Yelabry_2019").glob("*.csv")), []
    for part_path in part_paths:
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert len(part_paths) > 1
    assert list(rows[0]) == [
        name
        for name in lap_csv.EXPORT_COLUMNS
        if name not in ("gridposition", "resultposition")
    ]
    assert [(int(row["driver_id"]), int(row["lap"])) for row in rows] == [
        (driver_id, lap) for driver_id in (5, 2, 4, 1, 3, 0) for lap in range(1, 13)
    ]
    assert {row["driver_name"] for row in rows} == {'Al "Ace",\nRoe '}
    assert part_paths[0].read_text(encoding="utf-8").endswith(",false,,,1\n")


def test_reexport_overwrites_only_the_exported_race(spark, tmp_path):
    locations = ["../A/B: 100%", "../A/B: 100%", None, "é" * 400]
    data = make_timing_data(
        spark,
        [
            lap
            for race_id in range(4)
            for lap in make_drive_laps((90,), (91,), race_id=race_id)
        ],
        races=[
            {"id": race_id, "season": 2019, "location": location}
            for race_id, location in enumerate(locations)
        ],
    )
    lap_csv.write_laps(data.clean_laps, tmp_path)
    other_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("race=[023]*/*.csv")
    }
    lap_csv.write_laps(
        data.clean_laps.filter("race_id = 1 AND lap = 2").withColumn(
            "season", F.lit(2020)
        ),
        tmp_path,
    )

    assert len(files.list_names(spark, tmp_path)) == 4
    assert [path.name for path in tmp_path.glob("race=1_*")] == [
        "race=1_---A-B-_100-_2020"
    ]
    assert len(other_mtimes) >= 3 and other_mtimes == {
        path: path.stat().st_mtime_ns for path in other_mtimes
    }
    exported_df = lap_csv.read_laps(spark, tmp_path, data.clean_laps.columns)
    assert rows_of(exported_df.groupBy("race_id", "location").count()) == [
        (race_id, location, 1 if race_id == 1 else 2)
        for race_id, location in enumerate(locations)
    ]


def test_race_partition_contains_only_csv_and_allows_external_edits(spark, tmp_path):
    lap_csv.write_laps(
        make_timing_data(spark, make_drive_laps((90,), (91,))).clean_laps.select(
            "race_id", "lap_time_s"
        ),
        tmp_path,
    )
    (csv_path,) = (tmp_path / "race=1").iterdir()
    csv_path.write_text(csv_path.read_text().replace("91.0", "92.5"))
    assert rows_of(lap_csv.read_laps(spark, tmp_path, ["race_id", "lap_time_s"])) == [
        (90.0, 1),
        (92.5, 1),
    ]


def test_bulk_partition_rename_and_truncate_uses_few_jobs_and_bounded_batches(
    spark, tmp_path, monkeypatch
):
    def export(num_races: int, location: str) -> None:
        laps_df = spark.sql(
            f"SELECT id race_id, 2019L season, '{location}' location, 1L lap FROM range({num_races})"
        )
        lap_csv.write_laps(laps_df, tmp_path, races=spark.range(1000).toDF("race_id"))

    def record_batch_size(batch, request):
        batch_sizes.append(len(batch))
        return original_for_each(batch, request)

    original_for_each = lap_csv._for_each
    batch_sizes = []
    monkeypatch.setattr(lap_csv, "_for_each", record_batch_size)
    monkeypatch.setattr(lap_csv, "FOLDERS_PER_BATCH", 300)
    export(1001, "Old")
    assert count_spark_jobs(spark, lambda: export(500, "New")) < 50
    assert max(batch_sizes) == 300

    partition_names = [
        f"race={race_id}_{'New' if race_id < 500 else 'Old'}_2019"
        for race_id in range(1001)
    ]
    assert sorted(path.name for path in tmp_path.glob("race=*")) == sorted(
        partition_names
    )
    expected_lines = (
        [f"2019,New,1,{race_id}\n" for race_id in range(500)]
        + [""] * 500
        + ["2019,Old,1,1000\n"]
    )
    contents = [
        [path.read_text() for path in (tmp_path / name).glob("*.csv")]
        for name in partition_names
    ]
    assert contents == [
        [f"season,location,lap,race_id\n{line}"] for line in expected_lines
    ]


def test_read_laps_prunes_to_requested_races_after_partition_rename(spark, tmp_path):
    def read_races(*race_ids: int):
        return lap_csv.read_laps(
            spark, tmp_path, ["season", "location", "race_id"], race_ids
        )

    with pytest.raises(MissingInputError):
        read_races(1)
    for location in ("Old", "New", "New"):
        lap_csv.write_laps(
            spark.sql(
                f"SELECT id race_id, 1L season, '{location}' location FROM range(12)"
            ),
            tmp_path,
        )
    selected_df = read_races(1, 3, 3, 99)
    assert (
        rows_of(selected_df) == [(1, "New", 1), (1, "New", 3)]
        and len(selected_df.inputFiles()) == 2
    )
    assert rows_of(read_races(99)) == rows_of(read_races()) == []


def test_export_interrupted_between_renames_keeps_each_race_once_and_recovers_on_rerun(
    spark, tmp_path
):
    def export(location: str) -> None:
        lap_csv.write_laps(
            spark.sql(
                f"SELECT id race_id, 1L season, '{location}' location FROM range(2)"
            ),
            out_dir,
        )

    out_dir = tmp_path / "out"
    export("Old")
    (conflicting_dir := out_dir / "race=1_New_1").mkdir()
    with pytest.raises(FileExistsError):
        export("New")
    assert rows_of(
        lap_csv.read_laps(spark, out_dir, ["season", "location", "race_id"])
    ) == [(1, "New", 0), (1, "New", 1)]
    conflicting_dir.rmdir()
    export("Last")
    assert files.list_names(spark, out_dir) == ["race=0_Last_1", "race=1_Last_1"]


def test_keyed_table_returns_latest_write_per_key_before_and_after_compaction(
    spark, tmp_path
):
    def make_df(*rows):
        return create_literal_df(spark, rows, "race_id long, value string")

    table = KeyedTable(spark, tmp_path, ["race_id"], fold_size=2)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(make_df((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    first_snapshot_df = table.read()
    table.replace(make_df((1, "e")), touched=make_df((1, None), (2, None)))
    table.replace(make_df((4, "f")), touched=make_df((1, None)))
    assert rows_of(table.read()) == [(3, "d"), (4, "f")]
    table.replace(make_df((2, "g")))
    assert rows_of(KeyedTable(spark, tmp_path, ["race_id"]).read()) == [
        (2, "g"),
        (3, "d"),
        (4, "f"),
    ]
    table.compact()
    assert rows_of(table.read()) == [(2, "g"), (3, "d"), (4, "f")]
    assert len(table.unused_folders()) == len(list((tmp_path / "data").iterdir())) - 1
    assert first_snapshot_df.count() == 4


def test_compaction_limits_folders_read_after_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], fold_size=2)
    expected = {}
    for step in range(8):
        table.replace(
            create_literal_df(spark, [(step % 3, step)], "id long, step long")
        )
        expected[step % 3] = step
    current_df = KeyedTable(spark, tmp_path, ["id"]).read()
    assert dict(current_df.collect()) == expected
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 4


def test_long_running_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"]).overwrite(spark.range(9))
    other_run_df = KeyedTable.open(spark, tmp_path).read()
    table = KeyedTable(spark, tmp_path, ["id"], kept_versions=1)
    for size in range(1, 5):
        previous_df = table.read()
        table.overwrite(spark.range(size))
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert (other_run_df.count(), previous_df.count(), table.read().count()) == (
        9,
        3,
        4,
    )


def test_iteration_keeps_only_latest_checkpoint_and_operator_only_its_result(spark):
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())

    @workspace.keeps_only_result
    def add_three(df):
        checkpoint = workspace.IterationCheckpoint()
        for _ in range(3):
            df = checkpoint.advance(df.selectExpr("id + 1 AS id"))
            assert len(set(shared_dir.iterdir()) - initial_paths) == 1
        return df

    assert rows_of(add_three(spark.range(2))) == [(3,), (4,)]
    assert len(set(shared_dir.iterdir()) - initial_paths) == 1


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('task lost')) AS id")
        )
    assert KeyedTable(spark, tmp_path, ["id"]).read().count() == 3


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, tmp_path / "note", "första")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, tmp_path / "note", "second")
    assert files.read_text(spark, tmp_path / "note") == "första"
    assert files.list_names(spark, tmp_path) == ["note"]


def test_materialize_uses_shared_folder_and_cleanup_removes_only_scoped_tables(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_df = workspace.materialize(session.range(5))
    with workspace.short_lived_tables(session):
        workspace.materialize(session.range(5))
        assert len(list(tmp_path.iterdir())) == 2
    files.remove_if_temporary(session, tmp_path)
    assert len(list(tmp_path.iterdir())) == 1 and retained_df.count() == 5


def test_concurrent_actions_have_isolated_local_properties(spark):
    def set_and_get_description(description: str) -> str:
        spark.sparkContext.setJobDescription(description)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    barrier = Barrier(2, timeout=60)
    assert run_concurrently(
        partial(set_and_get_description, "first"),
        partial(set_and_get_description, "second"),
    ) == ["first", "second"]


def test_temporary_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    original_value = session.conf.get(conf_key)
    first_context, second_context = (
        workspace.temporary_setting(session, conf_key, value) for value in ("11", "12")
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert session.conf.get(conf_key) == "12"
    assert session.conf.get(conf_key) == original_value


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
