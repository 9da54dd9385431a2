"""Tyre degradation analysis: rates by compound, pace loss by tyre age, and models beyond a simple linear fit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.lines import fit_line
from lapwise.keys import (
    DRIVE_KEY,
    STINT_KEY,
    stint_window,
    earlier,
    cumulative_window,
    whole,
)
from lapwise.operators.races import with_race
from lapwise.scaling import quantiles
from lapwise.sources.workspace import materialize

MIN_CLIFF_LAPS = 10
# Minimum number of laps required on each side of a cliff.
CLIFF_MARGIN_LAPS = 3
# Above this squared correlation, the effects of lap number and tyre age cannot be separated.
MAX_COLLINEARITY = 0.9999

_FIT_TOLERANCE = 1e-6
# Approximate relative floating-point precision of a difference between sums of squares.
_SUM_RESOLUTION = 1e-14


def compute_compound_degradation(stints: DataFrame, races: DataFrame) -> DataFrame:
    """Aggregate the degradation rates of fitted stints by season, circuit and compound."""
    group_cols = ["season", "location", "compound"]
    summary = quantiles.aggregate_with_quantiles(
        materialize(
            with_race(stints, races, "season", "location").select(
                *group_cols, "total_laps", "deg_rate"
            )
        ),
        group_cols,
        [
            F.count("*").alias("stints"),
            F.avg("total_laps").alias("mean_stint_laps"),
            F.avg("deg_rate").alias("mean_deg_rate"),
            F.stddev_samp("deg_rate").alias("sd_deg_rate"),
        ],
        {"median_deg_rate": ("deg_rate", 0.5)},
    )
    return summary.select(
        *group_cols,
        "stints",
        "mean_stint_laps",
        "mean_deg_rate",
        "median_deg_rate",
        "sd_deg_rate",
    )


def compute_tyre_age_curve(green_stint_laps: DataFrame) -> DataFrame:
    """Compute pace loss relative to each stint's first green lap, by compound and tyre age."""
    pace_loss = F.col("lap_time_s") - F.first("lap_time_s").over(
        cumulative_window(stint_window())
    )
    loss_counts = (
        green_stint_laps.withColumn("loss_s", pace_loss)
        .filter(F.col("tireage") >= 0)
        .groupBy("compound", F.floor("tireage").alias("tyre_age"), "loss_s")
        .count()
    )
    lap_count = F.sum("count")
    return quantiles.aggregate_with_quantiles(
        materialize(loss_counts),
        ["compound", "tyre_age"],
        [
            lap_count.alias("laps"),
            (F.sum(F.col("loss_s") * F.col("count")) / lap_count).alias("mean_loss_s"),
        ],
        {"median_loss_s": ("loss_s", 0.5)},
        weight="count",
    )


def estimate_stint_survival(stints: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each compound. Stints not ending in a pit stop are censored.

    Stints are pre-aggregated, so the window processes one row per stint length rather than one per stint.
    """
    length_counts = stints.groupBy(
        "compound", F.col("total_laps").alias("stint_laps")
    ).agg(F.count("*").alias("ended"), F.count_if("ends_in_pit").alias("stopped"))
    length_window = Window.partitionBy("compound").orderBy("stint_laps")
    ended_before = F.coalesce(F.sum("ended").over(earlier(length_window)), F.lit(0))
    return length_counts.withColumn(
        "at_risk", F.sum("ended").over(whole(length_window)) - ended_before
    ).select(
        "compound",
        "stint_laps",
        "at_risk",
        "stopped",
        (F.col("ended") - F.col("stopped")).alias("censored"),
        F.product(1 - F.col("stopped") / F.col("at_risk"))
        .over(cumulative_window(length_window))
        .alias("survival"),
    )


def tyre_cliffs(pace_laps: DataFrame, min_laps: int = MIN_CLIFF_LAPS) -> DataFrame:
    """Fit a two-segment linear model to each long stint and return the best breakpoint and both slopes.

    A breakpoint at index k adds the hinge term ``max(0, x - k)`` to the linear model. By the Frisch-Waugh-Lovell
    theorem, its coefficient and SSE reduction follow from cumulative sums of the linear residuals and closed forms
    in k and n. Each lap is therefore scored as a candidate breakpoint, in time linear in the stint length.
    """
    full_window = whole(stint_window())
    running_window = cumulative_window(stint_window())
    k = F.col("fit_index").cast("double")
    n = F.col("fit_laps").cast("double")
    residual = F.col("residual")
    intercept, slope = fit_line("fit_index", over=full_window)
    linear_fit = (
        pace_laps.withColumns(
            {
                "fit_laps": F.count("*").over(full_window),
                "intercept": intercept,
                "slope": slope,
            }
        )
        .filter(F.col("fit_laps") >= min_laps)
        .withColumn(
            "residual", F.col("lap_time_s") - F.col("intercept") - F.col("slope") * k
        )
        .withColumns(
            {
                "line_sse": F.sum(residual * residual).over(full_window),
                "bend_dot_residual": k * F.sum(residual).over(running_window)
                - F.sum(k * residual).over(running_window),
            }
        )
    )

    laps_before, laps_after = k - 1, n - k
    scale = laps_after * (laps_after + 1) / (n * (n * n - 1))
    hinge_slope = scale * (n + 2 * k - 1)
    hinge_residual_ss = (
        scale * laps_before * k * (2 * laps_before * laps_after + n + 1) / 6
    )
    best_breakpoints = (
        linear_fit.filter(k.between(CLIFF_MARGIN_LAPS, n - CLIFF_MARGIN_LAPS))
        .withColumn("change", F.col("bend_dot_residual") / hinge_residual_ss)
        .withColumn("gain", F.col("change") * F.col("bend_dot_residual"))
        .withColumn("best_gain", F.max("gain").over(full_window))
        .filter(F.col("gain") >= F.col("best_gain") - _FIT_TOLERANCE)
    )

    rate_before = F.col("slope") - F.col("change") * hinge_slope
    breakpoint_cols = {
        "fit_laps": F.col("fit_laps"),
        "break_index": F.col("fit_index"),
        "break_lap": F.col("lap"),
        "rate_before": rate_before,
        "rate_after": rate_before + F.col("change"),
        "broken_sse": F.greatest(F.col("line_sse") - F.col("gain"), F.lit(0.0)),
        "line_sse": F.col("line_sse"),
    }
    return best_breakpoints.groupBy(*STINT_KEY).agg(
        *(
            F.min_by(value, "fit_index").alias(name)
            for name, value in breakpoint_cols.items()
        )
    )


def fit_fuel_and_tyre_effects(green_laps: DataFrame) -> DataFrame:
    """Estimate each race's fuel burn (lap number) and tyre age effects, in seconds per lap.

    The least-squares fit has a fixed effect per driver. Centring the cross-products within each drive removes
    those effects, and summing them over the race gives a system of two normal equations.
    """
    covariance_pairs = {
        "ll": ("lap", "lap"),
        "la": ("lap", "tireage"),
        "aa": ("tireage", "tireage"),
        "lt": ("lap", "lap_time_s"),
        "at": ("tireage", "lap_time_s"),
        "tt": ("lap_time_s", "lap_time_s"),
    }
    centred_sums = (
        green_laps.filter(F.col("tireage").isNotNull())
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("laps"),
            *(
                F.covar_pop(*pair).alias(name)
                for name, pair in covariance_pairs.items()
            ),
        )
        .groupBy("race_id")
        .agg(
            F.sum("laps").alias("fit_laps"),
            F.count("*").alias("drivers"),
            *(
                F.sum(F.col(name) * F.col("laps")).alias(name)
                for name in covariance_pairs
            ),
        )
    )
    ll, la, aa, lt, at, tt = (F.col(name) for name in covariance_pairs)
    collinearity = F.try_divide(la * la, ll * aa)
    determinant = F.when(collinearity <= MAX_COLLINEARITY, ll * aa - la * la)
    raw_sse = tt - F.col("lap_effect_s") * lt - F.col("age_effect_s") * at
    sse = F.when(raw_sse * (1 - collinearity) < tt * _SUM_RESOLUTION, 0.0).otherwise(
        raw_sse
    )
    return (
        centred_sums.withColumns(
            {
                "lap_effect_s": (lt * aa - at * la) / determinant,
                "age_effect_s": (at * ll - lt * la) / determinant,
            }
        )
        .withColumn("rmse_s", F.sqrt(sse / F.col("fit_laps")))
        .drop(*covariance_pairs)
    )
