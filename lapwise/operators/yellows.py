"""Process full-course-yellow (FCY) phases (safety cars and virtual safety cars) and identify green laps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.numbers import is_finite, row_no
from lapwise.functions.text import join_sorted_distinct
from lapwise.keys import drive_window, earlier, cumulative_window
from lapwise.operators.laps import OPENING_LAPS
from lapwise.scaling.joins import join_summary

# Width of the start-time buckets used for the first pass of phase merging.
_MERGE_BUCKET_S = 60


def select_fcy_phases(phases: DataFrame) -> DataFrame:
    """Select each phase's race ID, start lap, end lap and type."""
    return phases.select(
        "race_id",
        F.col("startlap").alias("start_lap"),
        F.col("endlap").alias("end_lap"),
        "type",
    )


def yellow_spans(phases: DataFrame) -> DataFrame:
    """Return one row per race with ``yellow_spans``, an array of merged lap ranges for each phase type.

    One row per race prevents overlapping phases from duplicating laps in a join. Ranges of the same type are
    disjoint, so their count is bounded by the race distance regardless of the number of input phases.
    """

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.get(acc, F.size(acc) - 1)
        overlaps = last_span.type.eqNullSafe(span.type) & (
            span.start_lap <= last_span.end_lap
        )
        extended_span = last_span.withField(
            "end_lap", F.greatest(last_span.end_lap, span.end_lap)
        )
        all_but_last = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(overlaps, F.array_append(all_but_last, extended_span)).otherwise(
            F.array_append(acc, span)
        )

    spans = F.sort_array(F.collect_set(F.struct("type", "start_lap", "end_lap")))
    return (
        select_fcy_phases(phases)
        .filter(F.col("start_lap") <= F.col("end_lap"))
        .groupBy("race_id", "type", "start_lap")
        .agg(F.max("end_lap").alias("end_lap"))
        .groupBy("race_id")
        .agg(F.aggregate(spans, F.slice(spans, 1, 1), merge_span).alias("yellow_spans"))
    )


def covering_spans() -> Column:
    """Filter a row's :func:`yellow_spans` to those that contain its ``lap``."""
    return F.filter(
        "yellow_spans", lambda span: F.col("lap").between(span.start_lap, span.end_lap)
    )


def tag_yellow_laps(laps: DataFrame) -> DataFrame:
    """Add ``under_fcy`` and ``fcy_types`` to laps already joined to their race's :func:`yellow_spans`.

    Phase bounds are inclusive. A phase with a null bound matches no laps.
    """
    matching_spans = covering_spans()
    return laps.withColumns(
        {
            "under_fcy": F.coalesce(F.array_size(matching_spans) > 0, F.lit(False)),
            "fcy_types": join_sorted_distinct(matching_spans.type),
        }
    )


def laps_under_fcy(laps: DataFrame, phases: DataFrame) -> DataFrame:
    """Tag a subset of laps with their FCY phases. For the full lap table, join the spans at load time instead."""
    return tag_yellow_laps(join_summary(laps, yellow_spans(phases), "race_id", "left"))


def mark_green_laps(laps: DataFrame, opening_laps: int = OPENING_LAPS) -> DataFrame:
    """Add ``is_green`` to FCY-tagged laps. Opening laps, pit in-laps, out-laps and FCY laps are not green."""
    is_pit_or_fcy = (
        F.col("is_pit")
        | F.lag("is_pit", 1, False).over(drive_window())
        | F.col("under_fcy")
    )
    return laps.withColumn("is_green", (F.col("lap") > opening_laps) & ~is_pit_or_fcy)


def green_laps(laps: DataFrame, opening_laps: int = OPENING_LAPS) -> DataFrame:
    """Filter FCY-tagged laps to those driven at racing speed."""
    return mark_green_laps(laps, opening_laps).filter("is_green").drop("is_green")


def green_lap_time() -> Column:
    """Return the lap time if :func:`mark_green_laps` flagged the lap as green, otherwise null."""
    return F.when(F.col("is_green"), F.col("lap_time_s"))


def merge_neutralised_periods(phases: DataFrame) -> DataFrame:
    """Merge each race's overlapping, adjacent and duplicate phases into disjoint race-time intervals.

    Phases with a missing start or end time, or a non-positive duration, are dropped. Deduplicating and merging
    within time buckets first reduces the input to the per-race window when a race has very many phases.
    """
    start = F.col("startracetime")
    end = F.col("endracetime")
    valid_phases = phases.filter(
        F.col("race_id").isNotNull() & is_finite(start) & is_finite(end) & (end > start)
    )
    spans = (
        valid_phases.groupBy("race_id", start.alias("start_s"), end.alias("end_s"))
        .agg(F.count("*").alias("phases"), F.collect_set("type").alias("types"))
        .withColumn("stretch", F.floor(F.col("start_s") / _MERGE_BUCKET_S))
    )
    periods = _merge_spans(_merge_spans(spans, "race_id", "stretch"), "race_id")
    return periods.select(
        "race_id",
        row_no(Window.partitionBy("race_id").orderBy("start_s")).alias("period_no"),
        "start_s",
        "end_s",
        (F.col("end_s") - F.col("start_s")).alias("duration_s"),
        "phases",
        join_sorted_distinct("types").alias("types"),
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    time_window = Window.partitionBy(*group_cols).orderBy("start_s", "end_s")
    is_period_start = F.coalesce(
        F.col("start_s") > F.max("end_s").over(earlier(time_window)), F.lit(True)
    )
    return (
        spans.withColumn("opens_period", is_period_start)
        .withColumn(
            "period", F.count_if("opens_period").over(cumulative_window(time_window))
        )
        .groupBy(*group_cols, "period")
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("phases").alias("phases"),
            F.array_distinct(F.flatten(F.collect_set("types"))).alias("types"),
        )
    )
