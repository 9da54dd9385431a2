"""Tests for partial reads of local and remote timing databases, and for publishing seasons. All data is synthetic."""

import json
import math
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapwise import cli
from lapwise.dataset import TimingData
from lapwise.errors import (
    ConfigurationError,
    DataCheckError,
    EmptySelectionError,
    MissingInputError,
)
from lapwise.plans import requests
from lapwise.plans.ingest import ingest_database
from lapwise.plans.publishing import publish_seasons
from lapwise.plans.race_loading import (
    load_race,
    load_requested_races,
    load_requested_data,
)
from lapwise.sources import database_files, lap_csv, sqlite, sqlite_vfs
from lapwise.sources.result_store import read_results
from lapwise.sources.schemas import DATABASE_KEYS, DATABASE_TABLES, SCHEMAS
from lapwise.sources.sqlite import Selection, TimingDatabase
from tests import odd_data
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_drive_laps,
    run_reference_query,
    rows_of,
    table,
    write_dataset,
)
from tests.test_sources import write_database

RACES, LAPS_PER_RACE = 100, 400
PRIMARY_KEY_SUFFIX = ", PRIMARY KEY (race_id, lapno, position))"


def write_laps(path: Path, ddl_suffix: str = PRIMARY_KEY_SUFFIX) -> Path:
    columns = ", ".join(
        f"[{name}]{' INTEGER' * (name == 'race_id')}" for name in SCHEMAS["laps"].names
    )
    script = f"""
        CREATE TABLE laps ({columns}{ddl_suffix};
        WITH RECURSIVE counted(n) AS (VALUES (0) UNION ALL SELECT n + 1 FROM counted LIMIT {RACES * LAPS_PER_RACE})
        INSERT INTO laps (race_id, lapno, position, laptime) SELECT n / {LAPS_PER_RACE}, n, 1, 'lap ' || n FROM counted
    """
    return Path(write_database(path, {}, script))


def remote(spark, folder: Path) -> str:
    """Mount the folder on ViewFS and return a URI that only Spark can open."""
    name = f"remote{abs(hash(folder))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./store", folder.as_uri()
    )
    return f"viewfs://{name}/store"


def object_store(spark, folder: Path) -> str:
    """Expose the folder as a simulated object store, using the 'local' scheme that both Arrow and Hadoop resolve."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.local.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set("fs.local.impl.disable.cache", "true")
    hadoop_conf.set(f"fs.viewfs.mounttable.default.link.{folder}", folder.as_uri())
    return f"local://{folder}"


def replace_nan_with_null(rows: list[dict]) -> list[dict]:
    return [
        {key: None if value != value else value for key, value in row.items()}
        for row in rows
    ]


def select(path: Path, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(f"{path.as_uri()}?mode=ro", uri=True)) as conn:
        return conn.execute(statement).fetchall()


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """Write a two-season dataset that covers every reason for excluding a row from publishing."""
    laps = [
        *make_drive_laps(
            (90.5,),
            ("junk", "A1", "2.0"),
            (-1, "A1", 2.5, math.nan),
            (91, "A1", "1e19"),
        )
    ]
    laps += [
        *make_drive_laps((92,), (93,), race_id=2),
        *make_drive_laps((94,), race_id=3),
        *make_drive_laps((95,), race_id=9),
    ]
    laps += [
        *make_drive_laps((96,), driver_id=8),
        {"race_id": 1, "lapno": 1, "position": 5},
    ]
    return write_dataset(
        tmp_path_factory.mktemp("archive"),
        laps=laps,
        races=[
            {"id": 1, "season": 2018, "comment": " nul\0 'é'\n"},
            {"id": 2, "season": 2019, "date": "2019-05-01", "location": "Marina"},
            {"id": 3},
            {"id": 4, "season": 2019, "date": "2019-06-01", "location": "Unrun"},
        ],
        drivers=[{"id": 1, "initials": "ONE", "name": ""}, {"id": 2}, {"id": 3}],
        retirements=[
            {"season": 2019, "driver_id": 2},
            {"season": 1990, "driver_id": 3},
        ],
        fcyphases=[
            {"id": 1, "race_id": 2, "startlap": 2, "endlap": 2, "type": "SC"},
            {"id": 2},
        ],
    )


@pytest.fixture(scope="module")
def published(spark, archive, tmp_path_factory) -> Path:
    output = tmp_path_factory.mktemp("published")
    assert cli.main(["publish", archive, str(output)], spark) == 0
    return output / "databases"


@pytest.mark.parametrize(
    "ending",
    [
        PRIMARY_KEY_SUFFIX,
        f"{PRIMARY_KEY_SUFFIX} WITHOUT ROWID",
        "); CREATE INDEX by_race ON laps (race_id)",
    ],
)
def test_planning_and_reading_with_race_filter_fetches_few_pages(tmp_path, ending):
    content = write_laps(tmp_path / "db", ending).read_bytes()
    fetched_ranges = set()

    def read_range(offset: int, length: int) -> bytes:
        fetched_ranges.add((offset, length))
        return content[offset : offset + length]

    race_filter = sqlite._IdFilter("race_id", "IN (7, 93)", True)
    with sqlite_vfs.connect(read_range, len(content)) as conn:
        condition = race_filter.condition(conn, "laps")
        key_ranges = sqlite._compute_key_ranges(conn, "laps", 300, race_filter)
        splits = [
            key_range.select(conn, "laptime", "laps", condition).fetchall()
            for key_range in key_ranges
        ]
    assert list(map(len, splits)) == [300, 300, 200]
    assert sum(length for _, length in fetched_ranges) < 0.1 * len(content)


def test_full_scan_planning_fetches_few_pages_and_fetch_error_is_not_treated_as_eof(
    tmp_path,
):
    content = write_laps(tmp_path / "db").read_bytes()
    allowed_fetches = iter(range(10))

    def read_range(offset: int, length: int) -> bytes:
        if next(allowed_fetches, None) is None:
            raise ConnectionError("the store is gone")
        return content[offset : offset + length]

    with pytest.raises(ConnectionError), sqlite_vfs.connect(
        read_range, len(content)
    ) as conn:
        key_ranges = sqlite._compute_key_ranges(conn, "laps", 10_000)
        key_ranges[1].select(conn, "*", "laps").fetchall()
    assert len(key_ranges) == 4


@pytest.mark.parametrize(
    ("ending", "tasks"),
    [
        (PRIMARY_KEY_SUFFIX, 5),
        ("); CREATE INDEX by_race ON laps (race_id)", 5),
        (")", 1),
    ],
)
def test_view_is_partitioned_when_indexed_and_preserves_rows_with_malformed_keys(
    spark, tmp_path, ending, tasks
):
    script = """
        INSERT INTO laps (race_id, lapno, position, laptime)
        VALUES (NULL, 1, 1, 'a'), (7, NULL, 1, 'b'), ('x', 1, 1, 'c'), (7, 2.5, 1, 'd'), (7, 2, x'00', 'e');
        ALTER TABLE laps RENAME TO stored;
        CREATE VIEW laps AS SELECT * FROM stored WHERE laptime != 'lap 0'
    """
    path = write_database(write_laps(tmp_path / "db", ending), {}, script)
    laps = sqlite.read_database(spark, [path], ["laps"], 10_000, {"laps": ["laptime"]})[
        "laps"
    ]
    assert rows_of(laps) == sorted(
        zip(
            [*"abcde", *(f"lap {lap_no}" for lap_no in range(1, RACES * LAPS_PER_RACE))]
        )
    )
    assert laps.rdd.getNumPartitions() == tasks
    assert (
        sqlite.read_database(spark, [path], ["laps"], 150, race_ids=[7])["laps"].count()
        == LAPS_PER_RACE + 3
    )


def test_union_view_key_ranges_preserve_duplicate_keys_and_fetch_only_their_own_pages(
    tmp_path,
):
    script = "ALTER TABLE laps RENAME TO half; CREATE VIEW laps AS SELECT * FROM half UNION ALL SELECT * FROM half"
    content = Path(write_database(write_laps(tmp_path / "db"), {}, script)).read_bytes()
    fetch_sizes = []

    def read_range(offset: int, length: int) -> bytes:
        fetch_sizes.append(length)
        return content[offset : offset + length]

    with sqlite_vfs.connect(read_range, len(content)) as conn:
        key_ranges, laps = sqlite._compute_key_ranges(conn, "laps", 9_999), []
    for key_range in key_ranges[:-1]:
        fetch_sizes.clear()
        with sqlite_vfs.connect(read_range, len(content)) as conn:
            laps += key_range.select(conn, "lapno, laptime", "laps")
        assert sum(fetch_sizes) < 0.2 * len(content)
    assert sorted(laps) == sorted(
        [(lap_no, f"lap {lap_no}") for lap_no in range(RACES * LAPS_PER_RACE)] * 2
    )


def test_large_remote_file_is_fetched_once_in_chunks_and_read_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(database_files, "PIECE_BYTES", 512 << 10)
    path = write_laps(tmp_path / "laps, [all] 100%.sqlite")
    database = TimingDatabase(
        spark, [remote(spark, tmp_path)], ["laps"], rows_per_split=10_000
    )
    (source,) = database._files.seek.collect()
    chunks = list(Path(source.copy.removeprefix("file:")).parent.iterdir())
    assert len(chunks) == math.ceil(path.stat().st_size / (512 << 10)) > 3
    path.write_bytes(b"not to be read again")

    laps = database.read(laps=Selection(["lapno", "laptime"]))["laps"].withColumn(
        "task", F.spark_partition_id()
    )
    rows = rows_of(laps)
    assert [row[:2] for row in rows] == [
        (lap_no, f"lap {lap_no}") for lap_no in range(RACES * LAPS_PER_RACE)
    ]
    assert len({task for *_, task in rows}) == 4


def test_executor_accessible_remote_file_uses_range_reads_without_copying(
    spark, tmp_path
):
    write_laps(tmp_path / "all laps")
    database = TimingDatabase(
        spark,
        [f"{object_store(spark, tmp_path)}/all laps"],
        ["laps"],
        rows_per_split=10_000,
    )
    assert rows_of(database._files.seek, "size", "copy") == [
        ((tmp_path / "all laps").stat().st_size, None)
    ]
    assert rows_of(database.read(laps=Selection(["lapno"]))["laps"]) == list(
        zip(range(RACES * LAPS_PER_RACE))
    )


def test_write_ahead_log_is_read_locally_and_raises_when_remote(spark, tmp_path):
    with closing(
        sqlite3.connect(write_database(tmp_path / "db", {"drivers": [{"id": 1}]}))
    ) as writer:
        writer.executescript(
            "PRAGMA journal_mode = WAL; INSERT INTO drivers (id) VALUES (2)"
        )
        assert rows_of(
            sqlite.read_database(spark, [tmp_path], ["drivers"])["drivers"], "id"
        ) == [(1,), (2,)]
        with pytest.raises(DataCheckError, match="db-wal"):
            TimingDatabase(spark, [remote(spark, tmp_path)], ["drivers"])


def test_falls_back_to_whole_file_fetch_when_executors_have_no_shared_directory(
    spark, tmp_path, monkeypatch
):
    write_laps(tmp_path / "db")
    session = spark.newSession()
    folder = remote(spark, tmp_path)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{folder}/shared")
    assert (
        sqlite.read_database(session, [f"{folder}/db"], ["laps"], race_ids=[3])[
            "laps"
        ].count()
        == LAPS_PER_RACE
    )
    monkeypatch.setattr(database_files, "_LARGEST_VALUE", 1000)
    with pytest.raises(ConfigurationError, match="too large"):
        TimingDatabase(session, [f"{folder}/db"], ["laps"])


@pytest.mark.parametrize("most_listed", [1, 10])
def test_id_filters_match_coerced_ids_regardless_of_list_size(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(sqlite, "MAX_LISTED_IDS", most_listed)
    laps = [
        {"race_id": race_id, "lapno": lap_no}
        for lap_no, race_id in enumerate([12, "12", 12.0, "12x", 12.5, None, 13, 14])
    ]
    path = write_database(
        tmp_path / "db",
        {"laps": laps, "races": [{"id": 13}, {"id": 14}], "drivers": [{"id": 1}]},
    )
    columns = {"laps": ["lapno"], "races": ["id"], "drivers": ["id"]}
    tables = sqlite.read_database(
        spark, [path], list(columns), columns=columns, race_ids=[12, 14]
    )
    assert list(map(rows_of, tables.values())) == [
        [(0,), (1,), (2,), (7,)],
        [(14,)],
        [(1,)],
    ]


def test_loads_requested_races_from_sharded_databases(
    cluster_spark, odd_folder, tmp_path
):
    tables = {
        name: replace_nan_with_null(rows)
        for name, rows in odd_data.tables(seed=7).items()
    }
    shards = [{name: tables[name][i::3] for name in DATABASE_TABLES} for i in range(3)]
    paths = [write_database(tmp_path / str(i), shard) for i, shard in enumerate(shards)]
    original_contents = [Path(path).read_bytes() for path in paths]
    actual = load_requested_races(
        cluster_spark,
        paths,
        table(cluster_spark, "race_requests", tables["race_requests"]),
    )

    source_tables = {
        name: make_arrow_table(name, tables[name]) for name in ("laps", "races")
    }
    request_counts = (
        run_reference_query(odd_folder, "pick_race")
        .group_by("race_id")
        .aggregate([([], "count_all")])
    )
    expected = run_reference_query(odd_folder, "laps_with_meta", **source_tables).join(
        request_counts, "race_id", join_type="inner"
    )
    assert 0 < expected.num_rows < len(tables["laps"])
    assert_tables_equal(
        actual, expected.rename_columns({"count_all": "requests"}), tolerance=0
    )
    assert [Path(path).read_bytes() for path in paths] == original_contents


def test_load_race_prunes_columns_and_pushes_down_race_filter(spark, tmp_path):
    tables = {
        "races": [{"id": 1, "season": 2019}, {"id": 2, "season": 2018}],
        "drivers": [{"id": 1, "initials": "A"}],
    }
    tables["laps"] = [*make_drive_laps((90,)), *make_drive_laps((91,), race_id=2)]
    # Reading any compound, or a lap time from race 2, raises an integer overflow in SQLite.
    overflow_exprs = {
        "compound": "abs(-9223372036854775807 - lapno)",
        "laptime": "abs(-9223372036854775806 - race_id) > 0",
    }
    columns = ", ".join(
        f"{overflow_exprs.get(name, f'[{name}]')} AS [{name}]"
        for name in SCHEMAS["laps"].names
    )
    script = f"ALTER TABLE laps RENAME TO stored; CREATE VIEW laps AS SELECT {columns} FROM stored"
    path = write_database(tmp_path / "db", tables, script)
    assert rows_of(
        load_race(spark, [path], columns=["driver_code", "lap", "laptime"])
    ) == [("A", 1, "1")]


def test_load_race_warns_on_fallback_and_raises_descriptive_errors(
    spark, published, tmp_path, caplog
):
    assert rows_of(
        load_race(spark, [published], 2019, "%nowhere%"), "race_id", "lap"
    ) == [(2, 1), (2, 2)]
    assert "no race of 2019 matches '%nowhere%'" in caplog.text
    with pytest.raises(EmptySelectionError, match="season 1990 has no races"):
        load_race(spark, [published], 1990)
    with pytest.raises(EmptySelectionError, match="race 4 has no laps"):
        load_race(spark, [published], 2019, "unrun")
    with pytest.raises(MissingInputError, match="table 'drivers' not found"):
        load_race(spark, [write_database(tmp_path / "db", {"races": []})])


def test_analyse_race_command_reads_directly_from_sqlite(
    spark, published, tmp_path, capsys
):
    assert (
        cli.main(["analyse-race", str(published), str(tmp_path), "--sqlite"], spark)
        == 0
    )
    assert "ONE|      92.5|" in capsys.readouterr().out


def test_trace_command_reads_directly_from_sqlite(spark, published, tmp_path):
    assert (
        cli.main(
            ["trace", str(published), str(tmp_path), "--sqlite", "--code", "ONE"], spark
        )
        == 0
    )
    assert rows_of(
        read_results(spark, tmp_path, "requested_traces"), "race_id", "lap_time_s"
    ) == [(2, 92.0), (2, 93.0)]


def test_request_results_match_between_parquet_and_sqlite_without_unused_columns(
    spark, tmp_path
):
    tables = {
        name: replace_nan_with_null(rows)
        for name, rows in odd_data.tables(seed=7).items()
    }
    unused_columns = {
        "races": "comment",
        "drivers": "carno",
        "laps": "gap",
        "starterfields": "team",
        "fcyphases": "id",
    }
    script = ";".join(
        f"ALTER TABLE {name} DROP COLUMN {column}"
        for name, column in unused_columns.items()
    )
    path = write_database(
        tmp_path / "db", {name: tables[name] for name in unused_columns}, script
    )
    parquet_data = TimingData(spark, write_dataset(tmp_path / "tables", **tables))
    race_requests = parquet_data["race_requests"]
    outputs = [tmp_path / "landed", tmp_path / "direct"]
    for data, output in zip(
        [parquet_data, load_requested_data(spark, [path], race_requests)], outputs
    ):
        requests.process_requests(data, race_requests, output)

    assert_tables_equal(
        *(
            lap_csv.read_laps(spark, output / lap_csv.EXPORT_FOLDER)
            for output in outputs
        )
    )
    names = [versions_dir.parent.name for versions_dir in outputs[0].glob("*/versions")]
    for name in names:
        assert_tables_equal(*(read_results(spark, output, name) for output in outputs))
    assert (
        len(names) == 11
        and not read_results(spark, outputs[1], "backtest_totals").isEmpty()
    )


def test_ingesting_older_schema_alongside_current_requires_fill_absent(
    spark, tmp_path, caplog
):
    def write_race_database(name: str, race_id: int, script: str = "") -> str:
        laps = [
            {"race_id": race_id, "lapno": 1, "position": 1, "gap": 0.5, "age_vsc": 2.0}
        ]
        return write_database(
            tmp_path / name, dict.fromkeys(DATABASE_TABLES, []) | {"laps": laps}, script
        )

    schema_changes = [
        "DROP COLUMN age_vsc",
        "DROP COLUMN gap",
        "ADD COLUMN gap AS (lapno * 7)",
    ]
    paths = [
        write_race_database(
            "older",
            1,
            ";".join(f"ALTER TABLE laps {change}" for change in schema_changes),
        ),
        write_race_database("current", 2),
    ]
    with pytest.raises(
        MissingInputError, match="older: table 'laps' lacks the columns age_vsc"
    ):
        ingest_database(spark, paths, tmp_path / "out")
    laps = ingest_database(spark, paths, tmp_path / "out", fill_absent=True)["laps"]
    assert rows_of(laps, "race_id", "gap", "age_vsc") == [(1, 7.0, None), (2, 0.5, 2.0)]
    assert "older: table 'laps' lacks the columns age_vsc" in caplog.text
    missing_key_path = write_race_database(
        "keyless", 3, "ALTER TABLE laps DROP COLUMN driver_id"
    )
    with pytest.raises(
        MissingInputError, match="keyless: table 'laps' lacks the columns driver_id$"
    ):
        ingest_database(
            spark, [*paths, missing_key_path], tmp_path / "out", fill_absent=True
        )


def test_view_requires_only_selected_and_filtered_columns(spark, tmp_path):
    path = write_database(
        tmp_path / "db", {}, "CREATE VIEW laps AS SELECT '90.5' AS laptime"
    )
    read_options = {"tables": ["laps"], "columns": {"laps": ["laptime"]}}
    assert rows_of(sqlite.read_database(spark, [path], **read_options)["laps"]) == [
        ("90.5",)
    ]
    with pytest.raises(MissingInputError, match="lacks the columns race_id"):
        sqlite.read_database(spark, [path], **read_options, race_ids=[1])


def test_ingest_filters_seasons_across_files_and_writes_nothing_for_unknown_season(
    spark, tmp_path
):
    dimension_tables = {
        "races": [{"id": race_id, "season": 2016 + race_id} for race_id in (1, 2, 3)],
        "drivers": [{"id": 1}, {"id": 2}],
    }
    fact_tables = {
        name: [{"race_id": race_id} for race_id in (1, 2, 3, 4, None)]
        for name in ("laps", "fcyphases", "qualifyings")
    }
    fact_tables["retirements"] = [
        {"season": 2017, "driver_id": 1},
        {"season": 2018, "driver_id": 2},
    ]
    empty_tables = dict.fromkeys(DATABASE_TABLES, [])
    paths = [
        write_database(tmp_path / str(i), empty_tables | tables)
        for i, tables in enumerate([dimension_tables, fact_tables])
    ]
    ingested = ingest_database(spark, paths, tmp_path / "out", seasons=[2017, 2019])
    assert (
        cli.main(
            ["ingest", *paths, str(tmp_path / "out"), "--seasons", "2018", "1990"],
            spark,
        )
        == 1
    )

    assert [
        rows_of(ingested[name], "race_id")
        for name in ("laps", "fcyphases", "qualifyings")
    ] == [[(1,), (3,)]] * 3
    assert [rows_of(ingested[name], "id") for name in ("races", "drivers")] == [
        [(1,), (3,)],
        [(1,), (2,)],
    ]
    assert rows_of(ingested["retirements"], "season") == [(2017,)]


def test_published_database_has_typed_columns_primary_keys_and_referential_integrity(
    published,
):
    db_2018, db_2019 = sorted(published.iterdir())
    assert select(
        db_2018,
        "SELECT driver_id, laptime, tireage, pitstopduration FROM laps ORDER BY position, lapno",
    ) == [
        *[
            (1, 90.5, 1, None),
            (1, None, 2, None),
            (1, -1.0, None, None),
            (1, 91.0, None, None),
        ],
        (None, None, None, None),
    ]
    assert select(
        db_2018, "SELECT DISTINCT typeof(laptime), typeof(tireage) FROM laps LIMIT 1"
    ) == [("real", "integer")]
    assert select(db_2018, "SELECT comment, name FROM races, drivers") == [
        (" nul\0 'é'\n", "")
    ]
    assert select(db_2019, "SELECT id FROM drivers") == [(1,), (2,)]
    for path in (db_2018, db_2019):
        assert (
            select(path, "PRAGMA integrity_check") == [("ok",)]
            and select(path, "PRAGMA foreign_key_check") == []
        )
        assert select(
            path, "SELECT count(*) FROM sqlite_master, pragma_foreign_key_list(name)"
        ) == [(8,)]
        for name, keys in DATABASE_KEYS.items():
            assert select(
                path,
                f"SELECT name FROM pragma_table_info('{name}') WHERE pk ORDER BY pk",
            ) == list(zip(keys))


def test_unpublished_rows_are_recorded_with_rejection_reason(spark, published):
    rows = spark.read.parquet(
        str(published.parent / "unpublished_rows.parquet")
    ).collect()
    assert sorted(
        (name, reason, next(iter(json.loads(row).values())))
        for name, reason, row in rows
    ) == [
        ("drivers", "never_named", 3),
        ("fcyphases", "unknown_race", 2),
        *[
            ("laps", "no_season", 3),
            ("laps", "unknown_driver", 1),
            ("laps", "unknown_race", 9),
        ],
        ("races", "no_season", 3),
        ("retirements", "no_season", 1990),
    ]


def test_reingesting_published_seasons_deduplicates_drivers(spark, published, tmp_path):
    ingest_database(spark, [published], tmp_path)
    assert rows_of(TimingData(spark, tmp_path).clean_laps, "lap_time_s") == [
        (90.5,),
        (91.0,),
        (92.0,),
        (93.0,),
    ]


def test_season_uploaded_to_object_store_matches_local_database(
    spark, archive, published, tmp_path
):
    publish_seasons(spark, archive, object_store(spark, tmp_path), [2019])
    uploaded, local = (
        folder / "timing-2019.sqlite" for folder in (tmp_path / "databases", published)
    )
    assert uploaded.stat().st_size == local.stat().st_size and select(
        uploaded, "PRAGMA integrity_check"
    ) == [("ok",)]
    assert select(uploaded, "SELECT * FROM laps") == select(local, "SELECT * FROM laps")


@pytest.mark.parametrize("store", [None, remote, object_store])
def test_republishing_overwrites_only_selected_season_and_nothing_on_failure(
    spark, archive, tmp_path, store
):
    output = f"{store(spark, tmp_path) if store else tmp_path}/out"
    publish_seasons(spark, archive, output)
    db_2018, db_2019 = paths = sorted((tmp_path / "out/databases").glob("[!.]*"))
    original_mtime = db_2018.stat().st_mtime_ns

    tables = {
        "races": [{"id": 1, "season": 2019}, {"id": 5, "season": 2018}],
        "drivers": [{"id": 1}],
    }
    table_sizes = publish_seasons(
        spark,
        write_dataset(tmp_path / "new", laps=make_drive_laps((80,)), **tables),
        output,
        [2019],
    )
    assert (2019, "laps", 1, 12) in rows_of(table_sizes) and table_sizes.count() == 7
    with pytest.raises(Exception, match="UNIQUE constraint failed"):
        publish_seasons(
            spark,
            write_dataset(
                tmp_path / "faulty", laps=make_drive_laps((70,)) * 2, **tables
            ),
            output,
        )
    with pytest.raises(EmptySelectionError):
        publish_seasons(spark, archive, output, [1990])

    assert (
        sorted(path for path in db_2018.parent.iterdir() if path.suffix != ".crc")
        == paths
    )
    assert db_2018.stat().st_mtime_ns == original_mtime and select(
        db_2019, "SELECT laptime FROM laps"
    ) == [(80.0,)]
    assert select(db_2019, "PRAGMA integrity_check") == [("ok",)]
