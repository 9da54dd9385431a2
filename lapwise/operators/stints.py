"""Split drives into tyre stints and fit a linear degradation model to each.

Every step is a window or an aggregate within a drive, so the whole pipeline shuffles the laps only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.lines import DEFAULT_PIT_LOSS_S, fit_line, stint_pit_loss
from lapwise.functions.numbers import row_no
from lapwise.functions.windows import centred_median
from lapwise.keys import (
    DRIVE_KEY,
    LAP_KEY,
    LAP_ORDER,
    STINT_KEY,
    drive_window,
    stint_window,
    cumulative_window,
    whole,
)
from lapwise.operators.races import with_race
from lapwise.sources.workspace import materialize

SMOOTHING_LAPS = 5
SLOW_LAP_CUT_S = 3.0
# A fit on fewer laps than this is dominated by noise.
MIN_RELIABLE_FIT_LAPS = 5

MODEL_COLUMNS = (
    *STINT_KEY,
    "compound",
    "total_laps",
    "fit_laps",
    "base_pace",
    "deg_rate",
    "is_last",
    "pit_loss",
)

# Sentinel for a missing tyre age. It is lower than any real age, so it is treated as a new set of tyres.
_UNKNOWN_AGE = -1.0
# The lap-to-stint range join uses blocks of 2**4 laps, or a power of that for stints that would span too many blocks.
_BLOCK_BITS = 4


def estimate_pit_losses(
    laps: DataFrame, smoothing_laps: int = SMOOTHING_LAPS
) -> DataFrame:
    """Add ``rolling_med``, the centred median lap time, and each pit lap's time loss relative to it.

    The window frame is row-based, so it extends across laps that were dropped during cleaning.
    """
    smoothed = laps.withColumn(
        "rolling_med", centred_median("lap_time_s", drive_window(), smoothing_laps)
    )
    return smoothed.withColumn(
        "pit_loss_est_s",
        F.when(F.col("is_pit"), F.col("lap_time_s") - F.col("rolling_med")),
    )


def with_previous_lap(laps: DataFrame) -> DataFrame:
    """Add the previous row's compound, tyre age and pit flag. The first row defaults to its own tyres and no stop."""
    window = drive_window()
    return laps.withColumns(
        {
            "previous_compound": F.coalesce(F.lag("compound").over(window), "compound"),
            "previous_tireage": F.coalesce(
                F.lag(_tyre_age_or_default()).over(window), _tyre_age_or_default()
            ),
            "after_pit": F.lag("is_pit", 1, False).over(window),
        }
    )


def mark_stint_starts(laps: DataFrame) -> DataFrame:
    """Add ``new_stint``: true on a drive's first lap, a compound change, a drop in tyre age or the lap after a stop."""
    return with_previous_lap(laps).withColumn(
        "new_stint",
        (F.row_number().over(drive_window()) == 1)
        | (F.col("compound") != F.col("previous_compound"))
        | (_tyre_age_or_default() < F.col("previous_tireage"))
        | F.col("after_pit"),
    )


def assign_stint_numbers(marked_laps: DataFrame) -> DataFrame:
    """Derive ``stint_no``, ``ends_stint`` and ``ends_drive`` from the ``new_stint`` flag."""
    next_starts_stint = F.lead("new_stint").over(drive_window())
    return marked_laps.withColumns(
        {
            "stint_no": F.count_if("new_stint").over(cumulative_window(drive_window())),
            "ends_stint": F.coalesce(next_starts_stint, F.lit(True)),
            "ends_drive": next_starts_stint.isNull(),
        }
    )


def number_stints(laps: DataFrame) -> DataFrame:
    """Label every clean lap with its stint, numbered from 1. A pit lap is the last lap of its stint."""
    return assign_stint_numbers(mark_stint_starts(laps))


def with_stint_median(stint_laps: DataFrame) -> DataFrame:
    """Add the stint's median lap time, including the pit lap, and ``stint_lap``, the row number within the stint."""
    return stint_laps.withColumns(
        {
            "stint_median_s": F.percentile("lap_time_s", 0.5).over(
                whole(stint_window())
            ),
            "stint_lap": row_no(stint_window()),
        }
    )


def pace_lap_index(threshold_s: float) -> tuple[Column, Column]:
    """Return a lap's index among its stint's representative laps (null if excluded), and the fallback flag.

    Pit laps and laps ``threshold_s`` or more above the median are excluded. If none remain, all laps are used instead.
    """
    is_pace_lap = ~F.col("is_pit") & (
        F.col("lap_time_s") < F.col("stint_median_s") + float(threshold_s)
    )
    fallback = ~F.bool_or(is_pace_lap).over(whole(stint_window()))
    index = F.when(fallback, F.col("stint_lap")).when(
        is_pace_lap, F.count_if(is_pace_lap).over(cumulative_window(stint_window()))
    )
    return index, fallback


def index_pace_laps(
    stint_laps: DataFrame, threshold_s: float = SLOW_LAP_CUT_S
) -> DataFrame:
    """Add ``fit_index`` and ``fallback`` from :func:`pace_lap_index`. No rows are dropped."""
    index, fallback = pace_lap_index(threshold_s)
    return with_stint_median(stint_laps).withColumns(
        {"fit_index": index, "fallback": fallback}
    )


def filter_pace_laps(indexed_laps: DataFrame) -> DataFrame:
    """Filter the output of :func:`index_pace_laps` to the laps used to fit the degradation models."""
    return indexed_laps.filter(F.col("fit_index").isNotNull()).select(
        *LAP_KEY,
        "driver_id",
        "stint_no",
        "fit_index",
        "lap_time_s",
        "stint_median_s",
        "fallback",
    )


def fit_stints(
    indexed_laps: DataFrame, default_pit_loss_s: float = DEFAULT_PIT_LOSS_S
) -> DataFrame:
    """Aggregate :func:`index_pace_laps` to one row per stint: lap range, degradation model and last-lap values.

    Spark prunes the columns that a caller does not select, along with the windows that compute them.
    """
    input_cols = set(indexed_laps.columns)
    label_cols = [name for name in ("driver_code", "compound") if name in input_cols]
    last_lap_cols = [
        name
        for name in ("pitstopduration", "pit_loss_est_s", "nextcompound")
        if name in input_cols
    ]
    base_pace, deg_rate = fit_line("fit_index")
    stints = indexed_laps.groupBy(*STINT_KEY, *label_cols).agg(
        F.min("lap").alias("start_lap"),
        F.max("lap").alias("end_lap"),
        F.count("*").alias("total_laps"),
        F.sum("lap_time_s").alias("total_s"),
        F.avg("lap_time_s").alias("avg_lap_s"),
        F.count("fit_index").alias("fit_laps"),
        base_pace.alias("base_pace"),
        deg_rate.alias("deg_rate"),
        F.bool_or("is_pit").alias("ends_in_pit"),
        F.bool_or("ends_drive").alias("is_last"),
        *(
            F.max(F.when(F.col("ends_stint"), F.col(name))).alias(name)
            for name in last_lap_cols
        ),
    )
    return stints.withColumn(
        "pit_loss", stint_pit_loss("is_last", "pitstopduration", default_pit_loss_s)
    )


def stint_models(stints: DataFrame) -> DataFrame:
    """Select each stint's length, degradation model and pit loss from the output of :func:`fit_stints`."""
    return stints.select(*MODEL_COLUMNS)


def filter_reliable_fits(
    stints: DataFrame, min_laps: int = MIN_RELIABLE_FIT_LAPS
) -> DataFrame:
    """Return the stints fitted on enough laps for a reliable degradation estimate."""
    return stints.filter(F.col("fit_laps") >= min_laps)


def stint_summary(stints: DataFrame, races: DataFrame) -> DataFrame:
    """Build the stint report from :func:`fit_stints` applied to laps with pit-loss estimates.

    ``pit_lap`` is the stint's last lap, whether or not that ended in a stop.
    """
    return with_race(stints, races, "season", "location").select(
        *DRIVE_KEY,
        *("season", "location", "driver_code", "stint_no", "compound"),
        *("start_lap", "end_lap", "total_laps", "avg_lap_s"),
        F.col("end_lap").alias("pit_lap"),
        *("pitstopduration", "pit_loss_est_s", "nextcompound"),
    )


def get_stint_ranges(stint_laps: DataFrame) -> DataFrame:
    """Return each stint's first and last lap, with positions to disambiguate duplicate lap numbers."""
    boundaries = {"start": F.col("new_stint"), "end": F.col("ends_stint")}
    return stint_laps.groupBy(*STINT_KEY).agg(
        *(
            F.max(F.when(boundaries[side], F.col(name))).alias(f"{side}_{name}")
            for side in boundaries
            for name in LAP_ORDER
        )
    )


def join_laps_to_stints(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Range join laps to a stored or manually edited stint table, returning one row per lap and matching stint.

    Ranges may overlap, nest or leave gaps. If the table has the position columns from :func:`get_stint_ranges`, they
    break ties between duplicate laps at a stint boundary. The join key includes a block of laps, which avoids a
    Cartesian product of laps and stints within a long drive.
    """
    lap = F.col("lap")
    start = F.col("start_lap")
    end = F.col("end_lap")
    block_bits = F.col("block_bits")
    in_range = lap.between(start, end)
    out_of_bounds = {
        "start_position": (lap == start)
        & (F.col("position") < F.col("start_position")),
        "end_position": (lap == end) & (F.col("position") > F.col("end_position")),
    }
    position_cols = [name for name in out_of_bounds if name in stints.columns]
    for name in position_cols:
        in_range &= ~F.coalesce(out_of_bounds[name], F.lit(False))

    def get_block_id(lap_number: Column) -> Column:
        return F.call_function("shiftright", lap_number.cast("long"), block_bits)

    stint_bits = (
        F.greatest(
            F.floor((F.log2(end.cast("double") - start) - 1) / _BLOCK_BITS), F.lit(1)
        )
        * _BLOCK_BITS
    )
    ranges = materialize(
        stints.filter(start <= end).select(
            *STINT_KEY,
            start,
            end,
            *position_cols,
            stint_bits.cast("int").alias("block_bits"),
        )
    )
    distinct_bits = F.lit(
        ranges.agg(F.collect_set(block_bits)).first()[0] or [_BLOCK_BITS]
    )
    stint_blocks = ranges.withColumn(
        "block", F.explode(F.sequence(get_block_id(start), get_block_id(end)))
    )
    return (
        laps.withColumn("block_bits", F.explode(distinct_bits))
        .withColumn("block", get_block_id(lap))
        .join(stint_blocks, [*DRIVE_KEY, "block_bits", "block"])
        .filter(in_range)
        .select(*laps.columns, "stint_no")
    )


def get_modal_compound(stint_laps: DataFrame) -> DataFrame:
    """Return each stint's most frequent compound, breaking ties alphabetically.

    Stints from :func:`number_stints` have one compound; edited ones from :func:`join_laps_to_stints` may have several.
    """
    counts = stint_laps.groupBy(*STINT_KEY, "compound").count()
    return counts.groupBy(*STINT_KEY).agg(
        F.min(F.struct(-F.col("count"), "compound")).compound.alias("compound")
    )


def _tyre_age_or_default() -> Column:
    return F.coalesce("tireage", F.lit(_UNKNOWN_AGE))
