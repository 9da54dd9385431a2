"""Grouping keys and window specs for timing data.

A *drive* is one driver in one race, and a *stint* is the part of a drive on one set of tyres. Both are bounded by
the race distance, so ordinary windows over them are safe, and one shuffle by drive serves both. Races, seasons and
circuits can be arbitrarily large; use :mod:`lapwise.scaling` for ordered operations over those.
"""

from pyspark.sql import Window, WindowSpec

DRIVE_KEY = ["race_id", "driver_id"]
STINT_KEY = [*DRIVE_KEY, "stint_no"]
PLAN_KEY = [*DRIVE_KEY, "plan_no"]

# A driver can have duplicate lap numbers, so position is part of both the sort order and the lap key.
LAP_ORDER = ["lap", "position"]
LAP_KEY = ["race_id", *LAP_ORDER]
STORED_LAP_KEY = ["race_id", "lapno", "position"]
FEED_LAP_KEY = [*DRIVE_KEY, "lapno"]


def drive_window() -> WindowSpec:
    """Return a window partitioned by drive, in lap order."""
    return Window.partitionBy(*DRIVE_KEY).orderBy(*LAP_ORDER)


def stint_window() -> WindowSpec:
    """Return a window partitioned by stint, in lap order."""
    return Window.partitionBy(*STINT_KEY).orderBy(*LAP_ORDER)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition. Keeping the ordering lets Spark reuse one sort across frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
