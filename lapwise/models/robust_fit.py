"""Fit tyre degradation with Huber regression, which downweights slow laps instead of dropping them at a cutoff."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.errors import ConvergenceError
from lapwise.functions.numbers import row_no
from lapwise.keys import STINT_KEY, stint_window
from lapwise.operators.stints import MIN_RELIABLE_FIT_LAPS

# The loss is quadratic for residuals up to this many seconds and linear beyond that.
HUBER_THRESHOLD_S = 0.5
MAX_STEPS = 200_000

_SCHEMA = "race_id long, driver_id long, stint_no long, fit_laps long, base_pace double, deg_rate double, loss double"
_RELATIVE_GAP, _ABSOLUTE_GAP = 1e-4, 1e-9


def fit_robust_stint_models(
    stint_laps: DataFrame,
    threshold_s: float = HUBER_THRESHOLD_S,
    min_laps: int = MIN_RELIABLE_FIT_LAPS,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit a line to each stint by minimising the Huber ``loss``, excluding the pit lap. Lap indices start at 1.

    There is no closed-form solution. Spark aggregates each stint into one row without an extra shuffle, and NumPy
    vectorises the iterations over each Arrow batch. The job fails with :class:`ConvergenceError` if any stint's loss
    is not provably within 0.01% of the minimum after ``max_steps`` iterations.
    """
    stints = (
        stint_laps.withColumn("x", row_no(stint_window()).cast("double"))
        .filter(~F.col("is_pit"))
        .groupBy(*STINT_KEY)
        .agg(
            F.count("*").alias("fit_laps"),
            F.collect_list(F.struct("x", "lap_time_s")).alias("laps"),
        )
        .filter(F.col("fit_laps") >= max(min_laps, 2))
    )
    return stints.mapInArrow(
        partial(_fit_batches, threshold=threshold_s, max_steps=max_steps), _SCHEMA
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], threshold: float, max_steps: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (column.to_numpy() for column in batch["laps"].flatten().flatten())
        fits = _fit_huber_lines(
            x, y, batch["fit_laps"].to_numpy(), threshold, max_steps
        )
        keys = {name: batch[name] for name in (*STINT_KEY, "fit_laps")}
        yield pa.record_batch(keys | dict(zip(("base_pace", "deg_rate", "loss"), fits)))


def _fit_huber_lines(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, threshold: float, max_steps: int
) -> np.ndarray:
    """Return the intercept, slope and loss of each contiguous group, using iteratively reweighted least squares.

    Each iteration's weighted residuals, scaled to within the threshold, are dual feasible and give a lower bound
    on the minimum loss. A group stops iterating once its duality gap is within tolerance.
    """
    fits = np.empty((3, len(sizes)))
    active_groups = np.arange(len(sizes))
    weight = np.ones(len(x))
    for _ in range(max_steps):
        if not len(active_groups):
            break
        group_sum = partial(np.add.reduceat, indices=np.cumsum(sizes) - sizes)
        repeat = partial(np.repeat, repeats=sizes)
        mean_x = group_sum(weight * x) / group_sum(weight)
        mean_y = group_sum(weight * y) / group_sum(weight)
        dx, dy = x - repeat(mean_x), y - repeat(mean_y)
        slope = group_sum(weight * dx * dy) / group_sum(weight * dx * dx)
        residual = dy - repeat(slope) * dx
        clipped = np.clip(residual, -threshold, threshold)
        loss = group_sum(clipped * (residual - clipped / 2))
        fits[:, active_groups] = mean_y - slope * mean_x, slope, loss

        dual = weight * residual
        dual *= repeat(
            threshold
            / np.maximum(
                np.maximum.reduceat(np.abs(dual), np.cumsum(sizes) - sizes), threshold
            )
        )
        group_mask = (
            loss - group_sum(dual * (residual - dual / 2))
            > _RELATIVE_GAP * loss + _ABSOLUTE_GAP
        )
        point_mask = repeat(group_mask)
        active_groups = active_groups[group_mask]
        sizes = sizes[group_mask]
        x = x[point_mask]
        y = y[point_mask]
        weight = threshold / np.maximum(np.abs(residual[point_mask]), threshold)
    if len(active_groups):
        raise ConvergenceError(
            f"the lines of {len(active_groups)} stints have not converged in {max_steps} steps"
        )
    return fits
