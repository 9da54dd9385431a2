"""Live view definitions: the state each view keeps from the feed, and the stages that derive its output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwise.keys import DRIVE_KEY, FEED_LAP_KEY
from lapwise.operators import feed, scoring

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StateTable:
    """State retained from the feed, with one row per value of ``keys``.

    ``distil`` reduces messages to state rows. It also accepts its own output unioned with new rows, and is insensitive
    to both order and duplicates, so late or replayed batches need no special handling.
    """

    name: str
    keys: Sequence[str]
    distil: Transform


@dataclass(frozen=True)
class Stage:
    """A table derived from the preceding one. Rows with different ``scope`` values are computed independently."""

    name: str
    scope: Sequence[str]
    derive: Transform


@dataclass(frozen=True)
class LiveView:
    """A state table (``ledger``), its downstream stages, and a transform applied to the final table on read."""

    ledger: StateTable
    stages: Sequence[Stage] = ()
    present: Transform = lambda df: df


# A withdrawn lap is kept as a tombstone, so that an older, late-arriving message cannot restore it.
_LAP_STATE = StateTable("laps", FEED_LAP_KEY, feed.latest_messages)


def current_laps() -> LiveView:
    """Build a view of the laps that remain after all corrections and withdrawals."""
    return LiveView(_LAP_STATE, present=feed.standing_laps)


def leaderboard() -> LiveView:
    """Build a view of each race's running order. A message re-reads one drive's laps; ranking uses drive summaries."""
    standings = _build_drive_stage("standings", feed.drive_standings)
    return LiveView(
        _LAP_STATE, [standings, Stage("leaderboard", ["race_id"], feed.leaderboard)]
    )


def stint_models() -> LiveView:
    """Build a view of each driver's stints and linear tyre wear models so far."""
    return LiveView(
        _LAP_STATE, [_build_drive_stage("stint_models", feed.live_stint_models)]
    )


def pit_losses() -> LiveView:
    """Build a view of the time lost in each pit stop, available once the surrounding laps have arrived."""
    return LiveView(_LAP_STATE, [_build_drive_stage("pit_losses", feed.pit_losses)])


def plan_deviation(plans: DataFrame) -> LiveView:
    """Build a view of each driver's deviation from each of their race plans."""

    def compute_deviation(laps: DataFrame) -> DataFrame:
        return scoring.plan_deviation(feed.as_clean_laps(laps), plans)

    return LiveView(
        _LAP_STATE, [_build_drive_stage("plan_deviation", compute_deviation)]
    )


def pace_windows() -> LiveView:
    """Build a view of field pace and feed latency per race and event-time window."""
    messages = StateTable("messages", ["race_id", "msg_id"], feed.windowed_messages)
    return LiveView(
        messages,
        [Stage("pace_windows", ["race_id", "window_start"], feed.pace_windows)],
    )


def running_spells() -> LiveView:
    """Build a view of each car's continuous running as session windows. A late line crossing can merge two windows."""
    crossings = StateTable("crossings", [*DRIVE_KEY, "crossed_at"], feed.line_crossings)
    return LiveView(
        crossings, [Stage("running_spells", DRIVE_KEY, feed.running_spells)]
    )


def _build_drive_stage(name: str, transform: Transform) -> Stage:
    return Stage(
        name, DRIVE_KEY, lambda lap_state: transform(feed.standing_laps(lap_state))
    )
