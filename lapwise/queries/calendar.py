"""Season and race calendar queries."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.functions import text
from lapwise.operators import races


def seasons(spark: SparkSession, folder: str) -> DataFrame:
    """List the seasons that have races."""
    return races.seasons(TimingData(spark, folder)["races"])


def season_races(spark: SparkSession, folder: str) -> DataFrame:
    """List all races by season and date."""
    return races.season_races(TimingData(spark, folder)["races"])


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Number each season's races in date order and add the tag used to name their outputs."""
    return races.build_season_calendar(TimingData(spark, folder)["races"])


def race_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's tag and its sanitized form for folder names."""
    tag = text.race_tag()
    return races.select_race_details(
        TimingData(spark, folder)["races"], "location", "season"
    ).select(
        "race_id",
        tag.alias("race_tag"),
        text.sanitize_folder_name(tag).alias("folder_tag"),
    )


def races_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Find the races that match each request's season and location pattern."""
    data = TimingData(spark, folder)
    return races.match_races_by_location(data["race_requests"], data["races"])


def pick_race(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earliest matching race for each request, falling back to the season's first race."""
    data = TimingData(spark, folder)
    return races.pick_race(data["race_requests"], data["races"]).drop(
        "location_like", "driver_code"
    )
