"""Join helpers that minimise shuffles of the lap table and avoid partitioning it by race."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.keys import DRIVE_KEY
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import materialize

# Maximum number of race ids to push down as an IN filter.
MAX_PUSHDOWN_RACE_IDS = 10_000


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Whether the size of the files behind ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_per_drive(
    laps: DataFrame,
    required: Sequence[DataFrame] = (),
    optional: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join lookup tables to laps, with the same semantics as :func:`join_lookups`.

    Small lookups are broadcast, so the laps are not shuffled. Lookups grow with the archive, though, and joining
    large ones in sequence would shuffle all laps once per join key, leaving a very large race in one skewed
    partition that later windows inherit. Large lookups are therefore joined to the distinct drive keys first.
    The laps are then shuffled once, by drive key, which is the partitioning downstream analyses need anyway.
    """
    if all(fits_in_broadcast(lookup) for lookup in (*required, *optional)):
        for lookup, how in _with_join_types(required, optional):
            laps = laps.join(lookup, _get_join_keys(lookup), how)
        return laps
    drives = join_lookups(laps.select(*DRIVE_KEY).distinct(), required, optional)
    if {key for lookup in required for key in _get_join_keys(lookup)} == set(DRIVE_KEY):
        return laps.join(drives, DRIVE_KEY)
    return join_null_safe(laps, drives, DRIVE_KEY)


def join_lookups(
    drives: DataFrame,
    required: Sequence[DataFrame] = (),
    optional: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join lookup tables that each have one row per race, per driver or per drive.

    ``required`` tables are inner-joined and ``optional`` tables are left-joined. Tables with the same join key
    are merged first, since Spark does not split a skewed partition if the next join uses the same key.
    """
    lookups_by_key: dict[tuple[str, ...], tuple[DataFrame, str]] = {}
    for lookup, how in _with_join_types(required, optional):
        keys = _get_join_keys(lookup)
        if tuple(keys) in lookups_by_key:
            existing, existing_how = lookups_by_key[tuple(keys)]
            lookup = existing.join(
                lookup, keys, how if existing_how == "inner" else "full"
            )
            how = existing_how
        lookups_by_key[tuple(keys)] = lookup, how
    for keys, (lookup, how) in lookups_by_key.items():
        drives = join_summary(drives, lookup, list(keys), how)
    return drives


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table aggregated on the join key, such as one row per race.

    AQE skew join handling only applies if both sides of the join come directly from a shuffle. An aggregate is
    already partitioned by its key, so it is repartitioned first unless it can be broadcast. This uses a hash of
    the key, because round-robin partitioning could assign rows differently when a task is retried.
    """
    keys = [on] if isinstance(on, str) else on
    return rows.join(
        (
            summary
            if fits_in_broadcast(summary)
            else summary.repartition(F.xxhash64(*keys))
        ),
        keys,
        how,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match as in ``groupBy``. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def build_race_filter(
    races: DataFrame, max_ids: int = MAX_PUSHDOWN_RACE_IDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows whose ``race_id`` appears in ``races``.

    Up to ``max_ids`` ids are pushed down to the Parquet scan as an IN filter, which skips the row groups
    of other races. Larger sets fall back to a semi-join.
    """
    ids_df = races.select("race_id").dropna().distinct()
    race_ids = [row.race_id for row in ids_df.take(max_ids + 1)]
    return (
        _build_semi_join_filter(ids_df)
        if len(race_ids) > max_ids
        else _build_in_filter(race_ids)
    )


class RaceScope(NamedTuple):
    """A set of races: a cheap-to-read DataFrame of distinct ``ids``, and a ``keep`` transform that filters to them."""

    ids: DataFrame
    keep: Callable[[DataFrame], DataFrame]


def resolve_race_scope(
    races: DataFrame, max_ids: int = MAX_PUSHDOWN_RACE_IDS
) -> RaceScope:
    """Resolve the race ids once for a multi-step job. Up to ``max_ids`` ids are inlined in its query plans."""
    non_null_ids_df = races.select("race_id").dropna()
    if len(id_rows := non_null_ids_df.limit(max_ids + 1).collect()) > max_ids:
        ids_df = materialize(non_null_ids_df.distinct())
        return RaceScope(ids_df, build_race_filter(ids_df, max_ids))
    distinct_rows = sorted(set(id_rows))
    ids_df = create_literal_df(
        races.sparkSession, distinct_rows, "race_id long"
    ).coalesce(1)
    return RaceScope(ids_df, _build_in_filter([row.race_id for row in distinct_rows]))


def _build_semi_join_filter(ids_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: join_summary(rows, ids_df, "race_id", "left_semi").select(
        *rows.columns
    )


def _build_in_filter(race_ids: Sequence[int]) -> Callable[[DataFrame], DataFrame]:
    # Build a single SQL expression, since isin() would send each id to the JVM in a separate call.
    predicate = F.expr(
        f"race_id IN ({', '.join(f'{race_id:d}L' for race_id in race_ids) or 'NULL'})"
    )
    return lambda rows: rows.filter(predicate)


def _get_join_keys(lookup: DataFrame) -> list[str]:
    return [key for key in DRIVE_KEY if key in lookup.columns]


def _with_join_types(
    required: Sequence[DataFrame], optional: Sequence[DataFrame]
) -> list[tuple[DataFrame, str]]:
    return [(lookup, "inner") for lookup in required] + [
        (lookup, "left") for lookup in optional
    ]
