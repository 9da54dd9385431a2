"""Minimise a convex objective with one parameter per row, such as a rating per driver.

There are too many parameters for MLlib, which keeps its coefficients on one machine. Here they stay in a
DataFrame, and only a few aggregates are collected per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapwise.errors import ConvergenceError
from lapwise.sources.workspace import IterationCheckpoint

MAX_STEPS = 1_000


def minimise(
    params: DataFrame,
    derivatives_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Find the ``value`` per ``id`` that minimises a loss plus an L2 penalty (half the sum of squared values).

    ``derivatives_fn`` maps rows of ``id`` and ``value`` to rows of ``id``, ``slope`` and ``curvature``, which sum
    per id to the loss's first and second derivatives. The loss must be convex and depend only on differences
    between values. The Hessian is then the identity plus a graph Laplacian, so the largest absolute gradient
    bounds the error and every value is guaranteed to be within ``tolerance`` of its optimum.

    Uses memoryless BFGS, preconditioned by the curvature. Each step evaluates ``derivatives_fn`` once.
    """
    zero = F.lit(0.0)
    iterate = params.select(
        "id", zero.alias("value"), zero.alias("step"), zero.alias("last_slope")
    )
    value, step, gradient, curvature = (
        F.col(name) for name in ("value", "step", "slope", "curvature")
    )
    gradient_change = gradient - F.col("last_slope")
    metric_exprs = {
        "worst_slope": F.max(F.abs(gradient)),
        "step_slope": F.sum(step * gradient),
        "step_change": F.sum(step * gradient_change),
        "change_slope": F.sum(gradient_change * gradient / curvature),
        "change_change": F.sum(gradient_change * gradient_change / curvature),
    }
    metric_cols = [expr.alias(name) for name, expr in metric_exprs.items()]
    penalty = {"slope": value, "curvature": F.lit(1.0)}
    param_aggs = [
        F.sum(name).alias(name) for name in ("value", "step", "last_slope", *penalty)
    ]
    checkpoint = IterationCheckpoint()
    for _ in range(max_steps):
        terms = iterate.withColumns(penalty).unionByName(
            derivatives_fn(iterate.select("id", "value")), allowMissingColumns=True
        )
        observation = Observation()
        state = checkpoint.advance(
            terms.groupBy("id").agg(*param_aggs).observe(observation, *metric_cols)
        )
        metrics = observation.get
        if (metrics.pop("worst_slope") or 0.0) <= tolerance:
            return state.select("id", "value")
        next_step = _compute_next_step(
            step, gradient / curvature, gradient_change / curvature, **metrics
        )
        iterate = state.select(
            "id",
            (value + next_step).alias("value"),
            next_step.alias("step"),
            gradient.alias("last_slope"),
        )
    raise ConvergenceError(
        f"the fit is not within {tolerance} of its optimum after {max_steps} steps"
    )


def _compute_next_step(
    step: Column,
    scaled_gradient: Column,
    scaled_gradient_change: Column,
    step_slope: float,
    step_change: float,
    change_slope: float,
    change_change: float,
) -> Column:
    if step_change <= 0:
        return -scaled_gradient
    overshoot = step_slope / step_change
    if overshoot > 0.5:
        # The last step overshot and may have increased the objective; backtrack before changing direction.
        return -overshoot * step
    scale = step_change / change_change
    momentum = change_slope / change_change - 2 * overshoot
    return momentum * step - scale * (
        scaled_gradient - overshoot * scaled_gradient_change
    )
