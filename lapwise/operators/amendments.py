"""Later corrections, additions and deletions of stored laps.

An amended lap remembers which amendment made it, and a deleted lap stays as a row marked ``deleted``. That is
what lets amendments arrive in any order: an older one can see that it has been overtaken, and a newer update
can bring a deleted lap back with the columns that amendments do not carry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.keys import STORED_LAP_KEY

UPSERT, DELETE = "U", "D"
AMENDED_COLUMNS = ("driver_id", "laptime", "compound", "tireage", "pitstopduration")

# The later amendment wins; an undated one is the earliest.
_PRECEDENCE = ("issued_at", "amend_id")


def _rejection_reason() -> Column:
    known_op = F.coalesce(F.col("op").isin(UPSERT, DELETE), F.lit(False))
    lacks_key = (
        F.col("race_id").isNull() | F.col("lapno").isNull() | F.col("position").isNull()
    )
    return F.when(~known_op, "unknown_op").when(lacks_key, "incomplete_key")


def filter_valid_amendments(amendments: DataFrame) -> DataFrame:
    """The amendments with a known operation and a full lap key."""
    return amendments.filter(_rejection_reason().isNull())


def invalid_amendments(amendments: DataFrame) -> DataFrame:
    """The amendments that cannot be applied, each once, with a ``reason``."""
    return (
        amendments.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def init_amendment_columns(laps: DataFrame) -> DataFrame:
    """Laps as first stored, with empty bookkeeping columns."""
    return laps.withColumns(
        {
            "amend_id": F.lit(None).cast("long"),
            "issued_at": F.lit(None).cast("timestamp"),
            "deleted": F.lit(False),
        }
    )


def compute_lap_updates(stored: DataFrame, amendments: DataFrame) -> DataFrame:
    """The new rows of the laps that the amendments change. Overtaken and repeated amendments change none."""
    latest = (
        filter_valid_amendments(amendments)
        .groupBy(*STORED_LAP_KEY)
        .agg(F.max(F.struct(*_PRECEDENCE, "op", *AMENDED_COLUMNS)).alias("new"))
    )
    new = F.col("new")
    is_newer = F.struct(*(new[name].alias(name) for name in _PRECEDENCE)) > F.struct(
        *_PRECEDENCE
    )
    # The semi-join lets a small batch be broadcast to the stored laps, which the outer join alone would not.
    named = stored.join(
        filter_valid_amendments(amendments), STORED_LAP_KEY, "left_semi"
    )
    return (
        latest.join(named, STORED_LAP_KEY, "left")
        .filter(is_newer)
        .withColumns({name: new[name] for name in (*_PRECEDENCE, *AMENDED_COLUMNS)})
        .withColumn("deleted", new["op"] == DELETE)
        .select(*stored.columns)
    )


def filter_active_laps(stored: DataFrame) -> DataFrame:
    """The laps that have not been deleted, with the ``amend_id`` that last changed each."""
    return stored.filter(~F.col("deleted")).drop("issued_at", "deleted")


def amend(laps: DataFrame, amendments: DataFrame) -> DataFrame:
    """The laps as they are after the amendments, without storing anything."""
    stored = init_amendment_columns(laps)
    untouched = stored.join(
        filter_valid_amendments(amendments), STORED_LAP_KEY, "left_anti"
    )
    return filter_active_laps(
        untouched.unionByName(compute_lap_updates(stored, amendments))
    )
