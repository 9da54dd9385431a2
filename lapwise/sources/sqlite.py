"""Read tables from SQLite timing databases, in parallel and without JDBC.

Planning tasks split each file's tables into key ranges, and reader tasks scan those ranges, wherever the file is
stored: see :mod:`~lapwise.sources.database_files`. Column selection and id filters are pushed down, so SQLite can serve
one race from an index without reading the pages of other races. A view is split by the documented key of the table it
represents, if that key is indexed. Other views are not split, because they would be recomputed for every range.

SQLite columns are dynamically typed. A value that does not match its column's declared type is read as null, and a
number in a text column is cast to a string.
"""

import logging
import pickle
import sqlite3
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwise.errors import MissingInputError
from lapwise.keys import DRIVE_KEY
from lapwise.scaling.joins import join_summary
from lapwise.sources.constants import create_literal_df
from lapwise.sources.database_files import MAX_REPORTED_ERRORS, connect, open_files
from lapwise.sources.schemas import DATABASE_KEYS, DATABASE_TABLES, SCHEMAS
from lapwise.sources.workspace import materialize

ROWS_PER_SPLIT = 100_000
# Maximum number of ids to push down in an IN list.
MAX_LISTED_IDS = 10_000

_ROWS_PER_BATCH = 10_000
_TASKS_PER_CORE = 4
# Row ids are considered dense if the file has at least this many bytes per id in their range.
_BYTES_PER_DENSE_ID = 4
_SPLIT_SCHEMA = "table_name string, key_range binary, problem string"
# Sentinel table name that marks a row of the split plan as a warning rather than an error.
_TOLERATED_MARKER = ""
# Comparing a value with its cast coerces it only if it is a well-formed number, so malformed values become null.
_CAST_TEMPLATES = {
    "bigint": "CASE WHEN CAST({0} AS INTEGER) = {0} THEN CAST({0} AS INTEGER) END",
    "double": "CASE WHEN CAST({0} AS NUMERIC) = {0} THEN CAST({0} AS REAL) END",
    "string": "CAST({0} AS TEXT)",
}

logger = logging.getLogger(__name__)


class Selection(NamedTuple):
    """The ``columns`` to read from a table and an optional id filter. By default, the whole table is read.

    ``only`` is a single-column DataFrame of the ids to keep. Its column is named after the integer column to filter on.
    """

    columns: Sequence[str] | None = None
    only: DataFrame | None = None


class TimingDatabase:
    """A set of SQLite files read as one database. Folders are expanded to their files, and paths are deduplicated.

    Every file must contain all of ``tables``, with the columns that are selected or filtered on. This is validated
    before any rows are read. With ``fill_absent``, columns missing from files with an older schema are read as null,
    with a warning. Key and filter columns are never filled this way.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        tables: Sequence[str] = DATABASE_TABLES,
        rows_per_split: int = ROWS_PER_SPLIT,
        fill_absent: bool = False,
    ):
        self.spark, self._fill_absent = spark, fill_absent
        self._files = open_files(spark, paths)
        self._rows_per_split = rows_per_split
        self._columns = {name: SCHEMAS[name].fieldNames() for name in tables}

    def read(self, **selections: Selection) -> dict[str, DataFrame]:
        """Read the selected rows of each named table from all files, cast to their declared types.

        Up to ``MAX_LISTED_IDS`` ids are pushed down to SQLite. Beyond that, only their range is pushed down, and Spark
        applies the exact filter with a semi join.
        """
        filters = {
            name: _build_id_filter(selection.only)
            for name, selection in selections.items()
        }
        requirements = {
            name: self._needs(name, selection) for name, selection in selections.items()
        }
        splits = self._plan(
            dict.fromkeys(self._columns, _Needs()) | requirements, filters
        )
        counts = dict(splits.groupBy("table_name").count().collect())
        if None in counts:
            errors = splits.where(F.isnull("table_name")).take(MAX_REPORTED_ERRORS)
            raise MissingInputError("; ".join(row.problem for row in errors))
        if _TOLERATED_MARKER in counts:
            warnings = "; ".join(
                row.problem
                for row in splits.where(splits.table_name == _TOLERATED_MARKER).take(
                    MAX_REPORTED_ERRORS
                )
            )
            logger.warning(
                "%d tables lack columns, which are read as null: %s",
                counts[_TOLERATED_MARKER],
                warnings,
            )
        max_tasks = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        tables = {}
        for name, (columns, ids_df) in selections.items():
            table_splits = splits.where(F.col("table_name") == name).repartition(
                min(counts.get(name, 1), max_tasks)
            )
            columns = list(columns or SCHEMAS[name].names)
            id_filter = filters[name]
            join_keys = (
                [id_filter.column] if id_filter and not id_filter.is_exact else []
            )
            df = _read_splits(
                self._files.with_whole(table_splits),
                name,
                dict.fromkeys(columns + join_keys),
                id_filter,
            )
            tables[name] = (
                join_summary(df, ids_df.distinct(), join_keys, "left_semi").select(
                    columns
                )
                if join_keys
                else df
            )
        return tables

    def table_sizes(self) -> DataFrame:
        """Return ``row_count`` and ``null_cells`` per file ``path`` and ``table_name``, aggregated in SQLite."""
        schema = StructType.fromDDL(
            "path string, table_name string, row_count long, null_cells long"
        )
        arrow_schema = to_arrow_schema(schema)
        statements = {}
        for table, names in self._columns.items():
            null_count_sql = " + ".join(f"count(*) - count([{name}])" for name in names)
            statements[table] = f"SELECT count(*), {null_count_sql} FROM [{table}]"

        def compute_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for source in _rows(batches):
                with connect(source) as database:
                    sizes = {
                        table: database.execute(statement).fetchone()
                        for table, statement in statements.items()
                    }
                yield _to_record_batch(
                    [(source["path"], table, *size) for table, size in sizes.items()],
                    arrow_schema,
                )

        return self._files.with_whole(self._files.seek).mapInArrow(
            compute_sizes, schema
        )

    def _needs(self, table: str, selection: Selection) -> "_Needs":
        selected = selection.columns or SCHEMAS[table].names
        filter_cols = selection.only.columns if selection.only else []
        required = [
            name
            for name in selected
            if not self._fill_absent or name in (*DATABASE_KEYS[table], *DRIVE_KEY)
        ]
        return _Needs(
            list(dict.fromkeys(required + filter_cols)),
            [name for name in selected if name not in required],
        )

    def _plan(
        self,
        requirements: Mapping[str, "_Needs"],
        filters: Mapping[str, "_IdFilter | None"],
    ) -> DataFrame:
        schema = StructType(
            [*self._files.seek.schema, *StructType.fromDDL(_SPLIT_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)
        rows_per_split = self._rows_per_split

        def plan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for source in _rows(batches):
                splits = [
                    source | split
                    for split in _plan_splits(
                        source, requirements, filters, rows_per_split
                    )
                ]
                yield pa.RecordBatch.from_pylist(splits, arrow_schema)

        return materialize(
            self._files.with_whole(self._files.seek).mapInArrow(plan_partition, schema)
        )


def read_database(
    spark: SparkSession,
    paths: Iterable[str],
    tables: Sequence[str] = DATABASE_TABLES,
    rows_per_split: int = ROWS_PER_SPLIT,
    columns: Mapping[str, Sequence[str]] | None = None,
    race_ids: Iterable[int] | None = None,
) -> dict[str, DataFrame]:
    """Read ``tables`` from a :class:`TimingDatabase`.

    ``columns`` optionally maps table names to the columns to read. ``race_ids`` filters every table that has a race id.
    """
    races = (
        None
        if race_ids is None
        else create_literal_df(
            spark, [(race_id,) for race_id in race_ids], "race_id long"
        )
    )

    def build_selection(name: str) -> Selection:
        key = "id" if name == "races" else "race_id"
        return Selection(
            (columns or {}).get(name),
            races.toDF(key) if races and key in SCHEMAS[name].names else None,
        )

    return TimingDatabase(spark, paths, tables, rows_per_split).read(
        **{name: build_selection(name) for name in tables}
    )


class _Needs(NamedTuple):
    """A table's column requirements: every file must have ``required``, while ``optional`` is null where missing."""

    required: Sequence[str] = ()
    optional: Sequence[str] = ()


class _IdFilter(NamedTuple):
    """A SQL predicate (``test``) on an integer column. An inexact filter may return false positives."""

    column: str
    test: str
    is_exact: bool

    def condition(self, database: sqlite3.Connection, table: str) -> str:
        """Build the predicate. A cast prevents index use, but is only safe to omit for a table's integer column."""
        type_query = "SELECT 1 FROM pragma_table_info(?) WHERE lower(name) = ? AND type LIKE '%INT%'"
        skip_cast = database.execute(
            type_query, [table, self.column]
        ).fetchone() and not _is_view(database, table)
        return (
            f"{'{0}' if skip_cast else _CAST_TEMPLATES['bigint']} {self.test}".format(
                f"[{self.column}]"
            )
        )


class _KeyRange(NamedTuple):
    """The range ``(after, up_to]`` over ``key``, a SQL column list. An empty bound leaves that side unbounded.

    ``among`` is an additional SQL predicate that rows must satisfy.
    """

    key: str = ""
    after: tuple = ()
    up_to: tuple = ()
    among: str = "1"

    def select(
        self,
        database: sqlite3.Connection,
        projection: str,
        table: str,
        condition: str = "1",
        suffix: str = "",
    ) -> sqlite3.Cursor:
        bounds = [(">", self.after), ("<=", self.up_to)]
        predicates = [
            f"({self.key}) {op} ({', '.join('?' * len(bound))})"
            for op, bound in bounds
            if bound
        ]
        query = f"SELECT {projection} FROM [{table}] WHERE {' AND '.join([*predicates, self.among, condition])} {suffix}"
        return database.execute(query, self.after + self.up_to)

    def cut(self, ends: Iterable[tuple]) -> list["_KeyRange"]:
        return [
            self._replace(after=lower, up_to=upper)
            for lower, upper in pairwise([self.after, *ends, self.up_to])
        ]


def _build_id_filter(only: DataFrame | None) -> _IdFilter | None:
    if only is None:
        return None
    (column,) = only.columns
    ids = sorted(row[0] for row in only.dropna().distinct().take(MAX_LISTED_IDS + 1))
    if len(ids) <= MAX_LISTED_IDS:
        return _IdFilter(
            column, f"IN ({', '.join(f'{value:d}' for value in ids)})", True
        )
    return _IdFilter(
        column,
        "BETWEEN {:d} AND {:d}".format(*only.agg(F.min(column), F.max(column)).first()),
        False,
    )


def _plan_splits(
    source: dict,
    requirements: Mapping[str, _Needs],
    filters: Mapping[str, _IdFilter | None],
    rows_per_split: int,
) -> list[dict]:
    """Return a file's missing-column warnings and the key ranges to read, or a single error row if it is invalid."""
    try:
        with connect(source) as database:
            warnings = []
            for table, (required, optional) in requirements.items():
                if problem := _describe_missing_schema(database, table, required):
                    raise LookupError(problem)
                if problem := _describe_missing_schema(database, table, optional):
                    warnings.append(
                        {
                            "table_name": _TOLERATED_MARKER,
                            "problem": f"{source['path']}: {problem}",
                        }
                    )
            return warnings + [
                {"table_name": table, "key_range": pickle.dumps(tuple(key_range))}
                for table, id_filter in filters.items()
                if source.get("content") is None
                for key_range in _compute_key_ranges(
                    database, table, rows_per_split, id_filter
                )
            ]
    except (LookupError, sqlite3.Error) as error:
        return [{"problem": f"{source['path']}: {error}"}]


def _describe_missing_schema(
    database: sqlite3.Connection, table: str, names: Sequence[str]
) -> str | None:
    """Return an error message if the table or any of the named columns is missing, otherwise None."""
    if not (existing_columns := _get_table_columns(database, table)):
        return f"table '{table}' not found"
    missing_columns = [name for name in names if name not in existing_columns]
    return (
        f"table '{table}' lacks the columns {', '.join(missing_columns)}"
        if missing_columns
        else None
    )


def _get_table_columns(database: sqlite3.Connection, table: str) -> set[str]:
    """Return the table's lowercased column names, including generated columns."""
    return {
        name
        for (name,) in database.execute(
            "SELECT lower(name) FROM pragma_table_xinfo(?)", [table]
        )
    }


def _compute_key_ranges(
    database: sqlite3.Connection,
    table: str,
    rows_per_split: int,
    id_filter: _IdFilter | None = None,
) -> list[_KeyRange]:
    """Split a table into key ranges of at most ``rows_per_split`` rows, scanning as little of it as possible.

    If the filter can use an index, only matching keys are scanned. Dense row ids are split arithmetically. Otherwise
    all keys are scanned, so that gaps between them do not skew the split sizes.
    """
    condition = id_filter.condition(database, table) if id_filter else "1"
    if _is_view(database, table):
        return _compute_view_ranges(database, table, rows_per_split, condition)
    full_range = _KeyRange(key := _get_storage_key(database, table))
    if not key:
        return [full_range]
    is_indexed = _is_indexed(database, table, condition)
    if not full_range.select(
        database, "1", table, condition if is_indexed else "1", "LIMIT 1"
    ).fetchone():
        return []
    if is_indexed:
        # The unary plus stops SQLite from choosing a full table scan to satisfy the ORDER BY.
        keys = full_range.select(database, key, table, condition, f"ORDER BY +{key}")
        boundaries = list(islice(keys, rows_per_split - 1, None, rows_per_split))
    elif row_ids := _get_dense_row_id_range(database, table, key):
        boundaries = [
            (row_id,) for row_id in row_ids[rows_per_split - 1 : -1 : rows_per_split]
        ]
    else:
        boundaries = _iter_split_boundaries(database, table, full_range, rows_per_split)
    return full_range.cut(boundaries)


def _compute_view_ranges(
    database: sqlite3.Connection, view: str, rows_per_split: int, condition: str
) -> list[_KeyRange]:
    """Split a view by its unenforced key. Duplicate keys share a split; null or non-integer keys go in a final one."""
    names = [f"[{name}]" for name in DATABASE_KEYS[view]]
    key = ", ".join(names)
    has_valid_key = " AND ".join(f"typeof({name}) = 'integer'" for name in names)
    range_predicate = "({0}) > ({1}) AND ({0}) <= ({1})".format(
        key, ", ".join("0" * len(names))
    )
    if _describe_missing_schema(database, view, DATABASE_KEYS[view]) or not _is_indexed(
        database, view, range_predicate
    ):
        return [_KeyRange()]
    valid_key_range = _KeyRange(key, among=has_valid_key)
    boundaries = _iter_split_boundaries(
        database, view, valid_key_range, rows_per_split, condition
    )
    return [*valid_key_range.cut(boundaries), _KeyRange(among=f"NOT ({has_valid_key})")]


def _iter_split_boundaries(
    database: sqlite3.Connection,
    table: str,
    key_range: _KeyRange,
    rows_per_split: int,
    condition: str = "1",
) -> Iterator[tuple]:
    """Yield the upper bound of every split except the last. OFFSET skips the keys in between without fetching them."""
    suffix = f"ORDER BY {key_range.key} LIMIT 2 OFFSET {rows_per_split - 1:d}"
    while (
        len(
            boundary_keys := key_range.select(
                database, key_range.key, table, condition, suffix
            ).fetchall()
        )
        == 2
    ):
        yield boundary_keys[0]
        key_range = key_range._replace(after=boundary_keys[0])


def _is_indexed(database: sqlite3.Connection, table: str, condition: str) -> bool:
    """Return whether SQLite can evaluate the condition without a full scan, including one for an automatic index."""
    plan_steps = [
        row[-1]
        for row in database.execute(
            f"EXPLAIN QUERY PLAN SELECT * FROM [{table}] WHERE {condition}"
        )
    ]
    return not any(
        step.startswith("SCAN") or " AUTOMATIC " in step for step in plan_steps
    )


def _get_dense_row_id_range(
    database: sqlite3.Connection, table: str, key: str
) -> range | None:
    if key.startswith('"'):
        return None
    min_id, max_id = (
        database.execute(f"SELECT {agg}({key}) FROM [{table}]").fetchone()[0]
        for agg in ("min", "max")
    )
    (file_size,) = database.execute(
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    return (
        range(min_id, max_id + 1)
        if (max_id - min_id) * _BYTES_PER_DENSE_ID <= file_size
        else None
    )


def _get_storage_key(database: sqlite3.Connection, table: str) -> str:
    """Return the table's clustering key, which is never null: the row id or the quoted primary key columns."""
    columns = database.execute(
        "SELECT lower(name), pk FROM pragma_table_xinfo(?) ORDER BY pk", [table]
    ).fetchall()
    # A row id alias is shadowed by a column of the same name.
    rowid_aliases = [
        name for name in ("rowid", "_rowid_", "oid") if name not in dict(columns)
    ]
    if not rowid_aliases:
        return ""
    try:
        database.execute(f"SELECT {rowid_aliases[0]} FROM [{table}] LIMIT 0")
    except sqlite3.OperationalError:
        return ", ".join(
            '"{}"'.format(name.replace('"', '""'))
            for name, pk_position in columns
            if pk_position
        )
    return rowid_aliases[0]


def _is_view(database: sqlite3.Connection, table: str) -> bool:
    statement = (
        "SELECT 1 FROM sqlite_master WHERE type = 'view' AND name = ? COLLATE NOCASE"
    )
    return database.execute(statement, [table]).fetchone() is not None


def _read_splits(
    splits: DataFrame, table: str, columns: Iterable[str], id_filter: _IdFilter | None
) -> DataFrame:
    schema = StructType([SCHEMAS[table][name] for name in columns])
    arrow_schema = to_arrow_schema(schema)
    casts = {
        field.name: _CAST_TEMPLATES[field.dataType.simpleString()].format(
            f"[{field.name}]"
        )
        for field in schema
    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            key_range = (
                _KeyRange(*pickle.loads(split["key_range"]))
                if split["key_range"]
                else _KeyRange()
            )
            with connect(split) as database:
                condition = id_filter.condition(database, table) if id_filter else "1"
                existing_columns = _get_table_columns(database, table)
                projection = ", ".join(
                    expr if name in existing_columns else "NULL"
                    for name, expr in casts.items()
                )
                cursor = key_range.select(database, projection, table, condition)
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield _to_record_batch(rows, arrow_schema)

    return splits.mapInArrow(read_partition, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
