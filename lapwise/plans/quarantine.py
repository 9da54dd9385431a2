"""Quarantine the laps rejected during cleaning, so that every dropped row can be audited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.dataset import TimingData
from lapwise.errors import DataCheckError
from lapwise.keys import DRIVE_KEY
from lapwise.operators.audits import rejected_laps
from lapwise.operators.laps import drives_with_meta, has_valid_time
from lapwise.sources.parquet import write_table
from lapwise.sources.workspace import cached


def quarantine_laps(data: TimingData, output: str) -> DataFrame:
    """Write the full rejected rows and their rejection reasons to the ``quarantined_laps`` table and return it.

    Raises :class:`DataCheckError` if the rejected and clean lap counts do not sum to the input count.
    """
    rejected_df = write_table(
        rejected_laps(data["laps"], data["races"], data["drivers"]),
        output,
        "quarantined_laps",
    )
    (stored_count, clean_count), rejected_count = (
        _count_stored_and_clean_laps(data),
        rejected_df.count(),
    )
    if clean_count + rejected_count != stored_count:
        raise DataCheckError(
            f"{clean_count} clean and {rejected_count} rejected laps do not add up to the {stored_count} stored"
        )
    return rejected_df


def _count_stored_and_clean_laps(data: TimingData) -> tuple[int, int]:
    """Count stored and clean laps in a single scan, shuffling one row per drive."""
    counts = (
        data["laps"]
        .groupBy(*DRIVE_KEY)
        .agg(F.count("*").alias("stored"), F.count_if(has_valid_time()).alias("timed"))
    )
    with cached(counts) as drives:
        matched_drives = drives_with_meta(drives, data["races"], data["drivers"])
        return (
            drives.agg(F.sum("stored")).first()[0] or 0,
            matched_drives.agg(F.sum("timed")).first()[0] or 0,
        )
