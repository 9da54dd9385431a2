"""Fitting and prediction for the linear tyre degradation model.

A model consists of the columns ``base_pace``, ``deg_rate``, ``total_laps`` and ``pit_loss``. Fitting uses 1-based
lap indexes, but prediction starts at ``index_origin``, which defaults to 0. Default predictions are therefore
one ``deg_rate`` below the fitted line; pass 1 to match it.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column
from lapwise.functions.numbers import is_positive

DEFAULT_PIT_LOSS_S = 22.0


def fit_line(
    lap_index: ColumnOrName,
    lap_time: ColumnOrName = "lap_time_s",
    over: WindowSpec | None = None,
) -> tuple[Column, Column]:
    """Return aggregate expressions for the least-squares intercept and slope, ignoring rows with a null index.

    For a single lap, the intercept is its time and the slope is 0. Pass ``over`` to get window expressions instead.
    """
    aggs = [
        agg_func(lap_time, lap_index)
        for agg_func in (F.regr_avgy, F.regr_avgx, F.regr_slope)
    ]
    mean_time, mean_index, slope = (
        aggs if over is None else [agg.over(over) for agg in aggs]
    )
    slope = F.coalesce(slope, F.lit(0.0))
    return mean_time - slope * mean_index, slope


def stint_pit_loss(
    is_last: ColumnOrName, duration: ColumnOrName, default_s: float = DEFAULT_PIT_LOSS_S
) -> Column:
    """Return the recorded pit stop duration if positive, otherwise the default. Null for the last stint."""
    recorded_duration = F.when(is_positive(duration), as_column(duration))
    return F.when(
        ~as_column(is_last), F.coalesce(recorded_duration, F.lit(float(default_s)))
    )


def effective_pit_loss(pit_loss: ColumnOrName = "pit_loss") -> Column:
    """Return the pit loss if positive, otherwise 0."""
    return F.when(is_positive(pit_loss), as_column(pit_loss)).otherwise(0.0)


def predict_lap_time(
    stint_lap: ColumnOrName = "stint_lap", index_origin: int = 0
) -> Column:
    """Predict the lap time for a 1-based lap number within the stint. The final lap includes the pit loss."""
    stint_lap = as_column(stint_lap)
    driving_time = F.col("base_pace") + F.col("deg_rate") * (
        stint_lap - 1 + index_origin
    )
    return driving_time + F.when(
        stint_lap == F.col("total_laps"), effective_pit_loss()
    ).otherwise(0.0)


def predict_driving_time(
    num_laps: ColumnOrName = "total_laps",
    base_pace: ColumnOrName = "base_pace",
    deg_rate: ColumnOrName = "deg_rate",
    index_origin: int = 0,
) -> Column:
    """Predict the total time of the first ``num_laps`` laps in closed form, excluding pit loss."""
    num_laps = as_column(num_laps).cast("double")
    return (
        num_laps * as_column(base_pace)
        + as_column(deg_rate) * num_laps * (num_laps - 1 + 2 * index_origin) / 2
    )
