"""Build the lap archive from the raw feed messages of finished races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import DataCheckError
from lapwise.keys import STORED_LAP_KEY
from lapwise.operators import feed, timing
from lapwise.sources import files
from lapwise.sources.keyed_table import KeyedTable
from lapwise.sources.workspace import cached


def prepare_archive(data: TimingData, output: str) -> DataFrame:
    """Archive the races in ``lap_feed``, which must contain all their messages, and return the full lap table.

    Writes three keyed tables to ``output``: ``laps``, ``untimed_laps`` for laps whose race time cannot be derived,
    and ``unkeyed_messages`` for messages without a lap key. Reprocessing a race replaces its rows, even if
    it no longer has any laps, and leaves other races unchanged.
    """
    messages, starters, phases = data.require(
        "lap_feed", "starterfields", "fcyphases"
    ).values()
    race_ids = messages.select("race_id").dropna().distinct()

    def get_table(name: str, key: str) -> KeyedTable:
        return KeyedTable(data.spark, files.join(output, name), [key])

    archive = get_table("laps", "race_id")
    with cached(timing.with_race_time(data.feed_laps)) as feed_laps:
        with cached(timing.archive_laps(feed_laps, starters, phases)) as laps:
            _check_unique_positions(laps)
            archive.replace(laps, race_ids)
        get_table("untimed_laps", "race_id").replace(
            feed_laps.filter(~timing.is_timed()).drop("race_time_ms"), race_ids
        )
    get_table("unkeyed_messages", "msg_id").replace(feed.unkeyed_messages(messages))
    return archive.read()


def _check_unique_positions(laps: DataFrame) -> None:
    duplicate = laps.groupBy(*STORED_LAP_KEY).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DataCheckError(
            f"race {duplicate.race_id} has position {duplicate.position} twice on lap {duplicate.lapno}"
        )
