"""Archive-wide summaries built from mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAP_QUANTILES = {"p05_s": 0.05, "p50_s": 0.5, "p95_s": 0.95}


def estimate_lap_time_quantiles(
    laps: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate lap-time quantiles per circuit and compound, each within ``rank_error`` of its true rank."""
    estimates = F.percentile_approx(
        "lap_time_s", list(LAP_QUANTILES.values()), int(1 / rank_error)
    )
    return laps.groupBy("location", "compound").agg(
        F.count("*").alias("laps"),
        *(estimates[i].alias(name) for i, name in enumerate(LAP_QUANTILES))
    )


def compute_archive_coverage(drives: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count laps, drivers and drives by season and circuit, by season, and overall, from one row per drive.

    Lap and drive counts are additive across circuits and exact. Distinct driver counts are not additive, so they
    are estimated by merging HyperLogLog sketches; at the default size the standard error is 0.6%.
    """
    level = F.element_at(
        F.lit(["location", "season", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    return (
        drives.groupBy("season", "location")
        .agg(
            F.sum("laps").alias("laps"),
            F.hll_sketch_agg("driver_id", sketch_bits).alias("drivers"),
            F.count("*").alias("drives"),
        )
        .rollup("season", "location")
        .agg(
            level.alias("level"),
            F.sum("laps").alias("laps"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"),
            F.sum("drives").alias("drives"),
        )
        .select("level", "season", "location", "laps", "drivers", "drives")
    )
