"""Build the race calendar and select races by season and location pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import matches_pattern, race_tag
from lapwise.scaling import running

_CALENDAR_COLUMNS = (
    "season",
    "date",
    "location",
    "nolaps",
    "tracklength",
    "availablecompounds",
)


def select_race_details(races: DataFrame, *columns: str) -> DataFrame:
    """Select columns from the race table, with ``id`` aliased to ``race_id`` to match the other tables."""
    return races.select(F.col("id").alias("race_id"), *columns)


def with_race(df: DataFrame, races: DataFrame, *columns: str) -> DataFrame:
    """Join columns from the race table. Rows with no matching race are dropped."""
    return df.join(select_race_details(races, *columns), "race_id")


def seasons(races: DataFrame) -> DataFrame:
    """Return the distinct seasons in the race table, in ascending order."""
    return races.select("season").distinct().orderBy("season")


def season_races(races: DataFrame, season: int | None = None) -> DataFrame:
    """Return races sorted by season and date, optionally filtered to one season."""
    selected_races = (
        races if season is None else races.filter(F.col("season") == season)
    )
    return select_race_details(selected_races, *_CALENDAR_COLUMNS).orderBy(
        "season", "date", "race_id"
    )


def build_season_calendar(races: DataFrame) -> DataFrame:
    """Return every race with its round number, its season's race count and the tag used to name its outputs.

    Dates are ISO strings and are compared lexicographically. Null dates sort first, and races with a null
    season form their own group.
    """
    numbered_races = running.add_window_aggregates(
        select_race_details(races, *_CALENDAR_COLUMNS),
        group=["season"],
        order=["date", "race_id"],
        before={"races_before": running.count()},
        overall={"season_races": running.count()},
    )
    return numbered_races.select(
        "race_id",
        "season",
        (F.col("races_before") + 1).alias("round_no"),
        "season_races",
        *_CALENDAR_COLUMNS[1:],
        race_tag().alias("race_tag"),
    )


def match_races_by_location(requests: DataFrame, races: DataFrame) -> DataFrame:
    """Join each request to every race in its season whose location matches its ``location_like``.

    Each pattern is evaluated once per circuit rather than once per race.
    """
    circuits = races.select("season", "location").distinct()
    matches = requests.join(circuits, "season").filter(
        matches_pattern("location", "location_like")
    )
    return (
        select_race_details(races, "season", "date", "location", "nolaps")
        .join(matches, ["season", "location"])
        .select("request_id", "race_id", "season", "date", "location", "nolaps")
    )


def pick_race(requests: DataFrame, races: DataFrame) -> DataFrame:
    """Resolve each request to its season's earliest matching race, falling back to the season's earliest race.

    ``matched`` distinguishes the two cases. If a season has no races, ``race_id``, ``date`` and ``location`` are null.
    """
    first_race_per_circuit = races.groupBy("season", "location").agg(
        F.min(F.struct("date", "id")).alias("visit")
    )
    is_unmatched = ~matches_pattern("location", "location_like")
    return (
        requests.join(first_race_per_circuit, "season", "left")
        .groupBy(*requests.columns)
        .agg(
            F.min(
                F.struct(
                    is_unmatched.alias("missed"), "visit.date", "visit.id", "location"
                )
            ).alias("pick")
        )
        .select(
            *requests.columns,
            F.col("pick.id").alias("race_id"),
            "pick.date",
            "pick.location",
            (~F.col("pick.missed")).alias("matched"),
        )
    )
