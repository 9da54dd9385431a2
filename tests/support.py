"""Test helpers for comparing DataFrames, running reference SQL queries and building small input tables."""

import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapwise.dataset import TimingData
from lapwise.queries import sql
from lapwise.sources.schemas import SCHEMAS
from tests.odd_data import START_TIME


def sample_folder(scale: str) -> str:
    """Return the path of the generated dataset for a scale factor, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the same table as :func:`make_arrow_table` and return it as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the folder's tables, applying any table overrides."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        arrow_table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{folder}/{name}.parquet")
        )
        connection.from_arrow(arrow_table).create(name)
    return connection


def run_reference_query(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL query in DuckDB against the folder's tables."""
    with connect_duckdb(folder, **overrides) as connection:
        return connection.sql(sql.statement(name)).to_arrow_table()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, "
            f"first {actual.take(mismatch_indices[:1]).to_pylist()} instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    tz_naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in data.schema
    ]
    sortable_fields = (
        field for field in data.schema if not pa.types.is_nested(field.type)
    )
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return data.cast(pa.schema(tz_naive_fields)).sort_by(
        [(field.name, "ascending") for field in sort_keys]
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def make_drive_laps(*laps: tuple, race_id: int = 1, driver_id: int = 1) -> list[dict]:
    """Build raw laps 1, 2, ... of one drive from (lap time, compound, tyre age, pit duration) tuples. Trailing fields are optional."""
    rows = []
    for lapno, lap in enumerate(laps, 1):
        lap_time, compound, age, duration = (
            *lap,
            *(None, "A3", lapno, None)[len(lap) :],
        )
        rows.append(
            {
                "race_id": race_id,
                "lapno": lapno,
                "position": driver_id,
                "driver_id": driver_id,
            }
            | {
                "laptime": _to_optional_str(lap_time),
                "compound": compound,
                "tireage": _to_optional_str(age),
                "pitstopduration": duration,
            }
        )
    return rows


def make_drive_messages(
    driver_id: int,
    *lap_times_s: float | None,
    race_id: int = 1,
    compound: str | None = "A3",
) -> list[dict]:
    """Build one feed message per lap of a drive, numbering laps from 1."""
    rows, crossed_at = [], START_TIME
    for lapno, lap_time_s in enumerate(lap_times_s, 1):
        crossed_at += timedelta(seconds=lap_time_s or 0)
        rows.append(
            {
                "msg_id": race_id * 10**6 + driver_id * 1000 + lapno,
                "race_id": race_id,
                "driver_id": driver_id,
            }
            | {
                "lapno": lapno,
                "laptime_ms": lap_time_s and round(lap_time_s * 1000),
                "compound": compound,
            }
            | {"withdrawn": False, "crossed_at": crossed_at, "received_at": crossed_at}
        )
    return rows


def make_timing_data(
    spark: SparkSession, laps: list[dict], **tables: list[dict]
) -> TimingData:
    """Build in-memory TimingData. Unless provided, races and drivers are derived from the laps and other tables are empty."""
    default_tables = {
        "races": [
            {"id": race_id, "season": 2019, "location": "Yelabry"}
            for race_id in {lap["race_id"] for lap in laps}
        ],
        "drivers": [
            {"id": driver_id, "initials": f"D{driver_id}"}
            for driver_id in {lap["driver_id"] for lap in laps}
        ],
    }
    rows_by_table = default_tables | tables | {"laps": laps}
    return TimingData(
        spark,
        "",
        {name: table(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS},
    )


def column(frame: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [row[name] for row in frame.orderBy(*order_by).collect()]


def _to_optional_str(value) -> str | None:
    return None if value is None else str(value)
