"""Load requested races directly from timing database files, without a full ingest.

The files are queried in three passes, each narrowing the filter for the next: the races in the requested seasons,
the rows for the selected races, and the drivers with laps in those races. A race, its laps and its drivers may
therefore be in different files. Source files are not modified.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import EmptySelectionError
from lapwise.keys import DRIVE_KEY
from lapwise.operators.laps import laps_with_meta, starter_grid
from lapwise.operators.races import pick_race
from lapwise.plans.requests import (
    DEFAULT_LOCATION,
    DEFAULT_SEASON,
    create_single_request,
    log_fallback_warnings,
)
from lapwise.sources.schemas import SCHEMAS
from lapwise.sources.sqlite import Selection, TimingDatabase
from lapwise.sources.workspace import materialize

# The source columns available on a loaded lap, by table, and the source names of renamed columns.
_SELECTABLE_COLUMNS = {
    "races": ["season", "date", "location", "nolaps", "tracklength"],
    "drivers": ["initials", "name"],
    "laps": SCHEMAS["laps"].names,
    "starterfields": ["gridposition", "resultposition", "team", "status"],
}
_SOURCE_COLUMN_NAMES = {
    "driver_code": "initials",
    "driver_name": "name",
    "lap": "lapno",
}
# The columns required for race selection and joins, regardless of which columns the caller requests.
_REQUIRED_COLUMNS = {
    "races": ["id", "season", "date", "location"],
    "drivers": ["id"],
    "laps": DRIVE_KEY,
    "starterfields": DRIVE_KEY,
}
# The source columns used by the analysis and its export, the backtest and the traces.
_ANALYSIS_COLUMNS = {
    "races": ["id", *_SELECTABLE_COLUMNS["races"]],
    "drivers": ["id", *_SELECTABLE_COLUMNS["drivers"]],
    "laps": [
        *(*DRIVE_KEY, "lapno", "position", "laptime", "racetime"),
        *("compound", "tireage", "pitstopduration", "nextcompound"),
    ],
    "starterfields": [*DRIVE_KEY, "gridposition", "resultposition"],
    "fcyphases": ["race_id", "startlap", "endlap", "type"],
}


def load_requested_races(
    spark: SparkSession,
    paths: Iterable[str],
    requests: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load the raw laps of the race each request resolves to, with race, driver and grid metadata.

    Each race is returned once, with its request count in the ``requests`` column. Requests that match no race or no
    laps produce no rows. If ``columns`` is set, only those columns and the keys are fetched.
    """
    laps, _ = _load_laps(spark, paths, requests, columns)
    return laps


def load_race(
    spark: SparkSession,
    paths: Iterable[str],
    season: int = DEFAULT_SEASON,
    location_like: str | None = DEFAULT_LOCATION,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load one race as in :func:`load_requested_races`. Raises :class:`EmptySelectionError` if no laps are found."""
    request = create_single_request(spark, season, location_like, None)
    laps, resolved_requests = _load_laps(spark, paths, request, columns)
    if (race_id := resolved_requests.first().race_id) is None:
        raise EmptySelectionError(f"season {season} has no races")
    if laps.isEmpty():
        raise EmptySelectionError(f"race {race_id} has no laps")
    return laps


def load_requested_data(
    spark: SparkSession, paths: Iterable[str], requests: DataFrame
) -> TimingData:
    """Load only the data that the jobs in :mod:`~lapwise.plans.requests` need to serve these requests.

    Columns those jobs do not use are filled with nulls and may be absent from the files.
    """
    tables, _ = _fetch_tables(spark, paths, requests, _ANALYSIS_COLUMNS)
    return TimingData(spark, "", tables | {"race_requests": requests})


def _load_laps(
    spark: SparkSession,
    paths: Iterable[str],
    requests: DataFrame,
    columns: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    selected_cols = {name for names in _SELECTABLE_COLUMNS.values() for name in names}
    if columns is not None:
        selected_cols &= {_SOURCE_COLUMN_NAMES.get(name, name) for name in columns}
    cols_by_table = {
        table: [*_REQUIRED_COLUMNS[table], *sorted(selected_cols.intersection(names))]
        for table, names in _SELECTABLE_COLUMNS.items()
    }
    if selected_cols.isdisjoint(_SELECTABLE_COLUMNS["starterfields"]):
        del cols_by_table["starterfields"]
    tables, resolved_requests = _fetch_tables(spark, paths, requests, cols_by_table)
    log_fallback_warnings(resolved_requests)
    request_counts = resolved_requests.groupBy("race_id").agg(
        F.count("*").alias("requests")
    )
    grid = [starter_grid(tables["starterfields"])] if "starterfields" in tables else []
    laps = laps_with_meta(
        tables["laps"], tables["races"], tables["drivers"], *grid, request_counts
    )
    return (
        laps.select(*columns or [*laps.drop("requests").columns, "requests"]),
        resolved_requests,
    )


def _fetch_tables(
    spark: SparkSession,
    paths: Iterable[str],
    requests: DataFrame,
    columns: Mapping[str, Sequence[str]],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the tables, with nulls in the columns that were not fetched, and the race each request resolves to."""
    database = TimingDatabase(spark, paths, list(columns))

    def fetch(filter_keys: DataFrame, *table_names: str) -> dict[str, DataFrame]:
        tables = database.read(
            **{
                name: Selection(list(dict.fromkeys(columns[name])), filter_keys)
                for name in table_names
            }
        )
        # Deduplicate drivers, since each season's file has its own copy.
        deduplicated = {
            name: df.distinct() if name == "drivers" else df
            for name, df in tables.items()
        }
        return {
            name: materialize(df).to(SCHEMAS[name]) for name, df in deduplicated.items()
        }

    tables = fetch(requests.select("season"), "races")
    resolved_requests = materialize(pick_race(requests, tables["races"]))
    tables |= fetch(
        resolved_requests.select("race_id"),
        *(name for name in columns if "race_id" in SCHEMAS[name].names),
    )
    tables |= fetch(tables["laps"].select(F.col("driver_id").alias("id")), "drivers")
    return tables, resolved_requests
