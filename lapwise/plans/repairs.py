"""Recover unparseable lap times so that cleaning drops fewer laps."""

from pyspark.sql import DataFrame

from lapwise.dataset import TimingData
from lapwise.operators.repairs import compute_lap_time_repairs, apply_repairs
from lapwise.sources.parquet import require_distinct_folders, write_table


def repair_laps(data: TimingData, output: str) -> DataFrame:
    """Write a repaired copy of ``laps`` and the ``repair_log``, overwriting previous output, and return the log."""
    require_distinct_folders(data.spark, data.folder, output)
    repair_log = write_table(
        compute_lap_time_repairs(data["laps"]), output, "repair_log"
    )
    write_table(apply_repairs(data["laps"], repair_log), output, "laps")
    return repair_log
