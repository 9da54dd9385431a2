"""Queries for backtesting stint models and measuring prediction error."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.keys import DRIVE_KEY
from lapwise.operators import backtest as ops
from lapwise.operators import scoring, stints


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and predicted race time per race and driver, without writing output."""
    return TimingData(spark, folder).backtest_totals


def total_time_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backtest error per race and driver, in seconds and as a percentage."""
    return backtest(spark, folder).select(*DRIVE_KEY, "diff_s", "diff_pct")


def predict_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the fitted stint models into predicted laps."""
    return scoring.predict_laps(TimingData(spark, folder).fitted_stints).drop(
        "pred_race_time_s"
    )


def predicted_race_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted cumulative race time after each lap."""
    return scoring.predict_laps(TimingData(spark, folder).fitted_stints).select(
        *DRIVE_KEY, "lap_seq", "pred_race_time_s"
    )


def predicted_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted total race time per race and driver."""
    return scoring.predict_totals(TimingData(spark, folder).fitted_stints)


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted time of each lap, with the cumulative error."""
    return ops.actual_vs_predicted(TimingData(spark, folder).indexed_laps)


def backtest_error_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up backtest errors by season and circuit, by season, and overall."""
    data = TimingData(spark, folder)
    return ops.roll_up_errors(data.backtest_totals, data["races"])


def holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the degradation model out of sample: fit on two thirds of each stint and predict the rest."""
    return ops.holdout_backtest(
        stints.filter_pace_laps(TimingData(spark, folder).indexed_laps)
    )


def backtest_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backtest over a parameter grid to find the settings that best reproduce race times."""
    return ops.sweep_parameters(TimingData(spark, folder).stint_laps)


def rank_stint_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total time of each user-defined race plan and rank each driver's plans of equal distance."""
    return scoring.rank_plans(TimingData(spark, folder)["stint_plans"])
