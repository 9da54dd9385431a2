"""Data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.operators import audits
from lapwise.sources.schemas import DATABASE_TABLES


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key."""
    return audits.foreign_key_audit(TimingData(spark, folder).require(*DATABASE_TABLES))


def lap_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find drives whose laps are missing, duplicated or inconsistent with the starter list."""
    data = TimingData(spark, folder)
    return audits.audit_lap_sequences(data["laps"], data["starterfields"])


def race_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find laps whose stored race time does not match the previous lap's race time plus the lap time."""
    return audits.audit_race_times(TimingData(spark, folder).clean_laps)


def compound_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find compounds recorded in a race but not listed as available for it."""
    data = TimingData(spark, folder)
    return audits.audit_compounds(data["laps"], data["races"])


def retirement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile per-season accident and failure counts with race results and convert them to rates."""
    data = TimingData(spark, folder)
    return audits.reconcile_retirements(
        data["retirements"], data["starterfields"], data["races"]
    )
