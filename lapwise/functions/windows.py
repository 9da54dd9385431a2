"""Window expressions that Spark lacks or evaluates slowly."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column


def centred_median(value: ColumnOrName, window: WindowSpec, frame_size: int) -> Column:
    """Return the exact centred rolling median over ``frame_size`` rows, truncated at partition boundaries.

    An even-sized frame has one more preceding row than following. Sorting a small array of neighbouring values is
    several times faster than ``percentile`` over a sliding frame, which builds a hash table for every row.
    """
    if frame_size < 1:
        raise ValueError(f"a rolling median needs at least one row, not {frame_size}")
    offsets = range(-(frame_size // 2), (frame_size - 1) // 2 + 1)
    frame = [
        F.lead(value, offset).over(window) if offset else as_column(value)
        for offset in offsets
    ]
    num_values = sum(item.isNotNull().cast("int") for item in frame)
    sorted_desc = F.sort_array(F.array(*frame), asc=False)
    return (
        F.get(sorted_desc, F.shiftright(num_values - 1, 1)) / 2
        + F.get(sorted_desc, F.shiftright(num_values, 1)) / 2
    )


def adjacent_lap_value(
    value: ColumnOrName, window: WindowSpec, offset: int, lap_col: str = "lap"
) -> Column:
    """Return the value from the next (``offset`` 1) or previous (-1) row, or null if the laps are not consecutive."""
    return F.when(
        F.lead(lap_col, offset).over(window) == F.try_add(lap_col, F.lit(offset)),
        F.lead(value, offset).over(window),
    )
