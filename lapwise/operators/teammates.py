"""Teammate analysis: head-to-head records and connected components of the teammate graph.

A *line-up* is one team's drivers in one race. Team names are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.numbers import percent_over
from lapwise.keys import DRIVE_KEY
from lapwise.operators.races import with_race
from lapwise.scaling.components import connected_components
from lapwise.scaling.joins import join_summary
from lapwise.sources.workspace import materialize

LINE_UP_KEY = ["race_id", "team"]
# Teams enter two cars, or a dozen in a large race. Line-ups above this size are skewed and are paired across tasks.
LINE_UP_SKEW_THRESHOLD = 64


def with_line_up(starters: DataFrame) -> DataFrame:
    """Return the starters that have a team, with their line-up's size (``cars``) and ``lowest_id``."""
    entries = starters.filter(F.col("team").isNotNull())
    sizes = entries.groupBy(*LINE_UP_KEY).agg(
        F.count("*").alias("cars"), F.min("driver_id").alias("lowest_id")
    )
    return join_summary(entries, sizes, LINE_UP_KEY)


def build_teammate_pairs(
    starters: DataFrame, *columns: str, tile: int = LINE_UP_SKEW_THRESHOLD
) -> DataFrame:
    """Return each race's teammate pairs, as structs ``a`` and ``b`` of their ``columns``; ``a`` has the lower id.

    Use this for pairwise metrics. The self-join is salted: a skewed line-up is split into buckets of about ``tile``
    drivers, so its pairs are distributed across the cluster.
    """
    num_tiles = F.ceil(F.col("cars") / tile)
    driver_struct = F.struct("driver_id", *columns)
    entries = with_line_up(starters).select(
        *LINE_UP_KEY, num_tiles.alias("tiles"), driver_struct.alias("car")
    )
    a = entries.select(
        *LINE_UP_KEY,
        F.pmod(F.xxhash64("car.driver_id"), "tiles").alias("tile"),
        F.col("car").alias("a"),
    )
    b = entries.select(
        *LINE_UP_KEY,
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.col("car").alias("b"),
    )
    return (
        a.join(b, [*LINE_UP_KEY, "tile"])
        .filter(F.col("a.driver_id") < F.col("b.driver_id"))
        .drop("tile")
    )


def compare_teammates(
    starters: DataFrame, pace: DataFrame, races: DataFrame
) -> DataFrame:
    """Compare each pair of teammates per season on grid position, finishing position and race pace."""
    comparison_cols = ("season", "gridposition", "resultposition", "median_lap_s")
    entries = (
        with_race(starters, races, "season")
        .join(pace, DRIVE_KEY, "left")
        .select(*DRIVE_KEY, "team", *comparison_cols)
    )

    def count_wins(side: str, other_side: str, position_col: str) -> Column:
        position = F.col(f"{side}.{position_col}")
        return F.count_if(
            (position >= 1) & (position < F.col(f"{other_side}.{position_col}"))
        )

    return (
        build_teammate_pairs(materialize(entries), *comparison_cols)
        .groupBy(
            "a.season",
            "team",
            F.col("a.driver_id").alias("driver_a"),
            F.col("b.driver_id").alias("driver_b"),
        )
        .agg(
            F.count("*").alias("races"),
            count_wins("a", "b", "gridposition").alias("grid_wins_a"),
            count_wins("b", "a", "gridposition").alias("grid_wins_b"),
            count_wins("a", "b", "resultposition").alias("result_wins_a"),
            count_wins("b", "a", "resultposition").alias("result_wins_b"),
            F.avg(percent_over("a.median_lap_s", "b.median_lap_s")).alias(
                "mean_pace_gap_pct"
            ),
        )
    )


def find_teammate_networks(
    starters: DataFrame, max_ordinary: int = LINE_UP_SKEW_THRESHOLD
) -> DataFrame:
    """Return each driver's network id (its lowest driver id), network size and number of direct teammates.

    One edge from each driver to their line-up's lowest id gives the same connected components as all pairs would.
    """
    entries = materialize(with_line_up(starters.select(*LINE_UP_KEY, "driver_id")))
    components = connected_components(entries, "driver_id", "lowest_id").toDF(
        "driver_id", "network_id"
    )
    sizes = components.groupBy("network_id").agg(
        (F.count("*") + 1).alias("network_size")
    )
    drivers = (
        starters.select("driver_id")
        .distinct()
        .join(components, "driver_id", "left")
        .join(_count_teammates(entries, max_ordinary), "driver_id", "left")
        .withColumn("network_id", F.coalesce("network_id", "driver_id"))
    )
    return (
        join_summary(drivers, sizes, "network_id", "left")
        .fillna({"network_size": 1, "teammates": 0})
        .select("driver_id", "network_id", "network_size", "teammates")
    )


def _count_teammates(entries: DataFrame, max_ordinary: int) -> DataFrame:
    """Count distinct teammates, enumerating driver pairs only for line-ups of at most ``max_ordinary`` cars.

    Drivers in exactly the same skewed line-ups form a cohort. They share their teammates in those line-ups, so these
    are counted per cohort. A pair from a non-skewed line-up adds one unless it was already counted that way.
    """
    non_skewed = entries.filter(F.col("cars") <= max_ordinary)
    skewed = entries.filter(F.col("cars") > max_ordinary)
    pairs = (
        non_skewed.groupBy(*LINE_UP_KEY)
        .agg(F.collect_list("driver_id").alias("line_up"))
        .select(F.explode("line_up").alias("driver_id"), "line_up")
        .select(
            "driver_id",
            F.explode(F.array_remove("line_up", F.col("driver_id"))).alias("mate_id"),
        )
        .distinct()
    )
    if skewed.isEmpty():
        return pairs.groupBy("driver_id").agg(F.count("*").alias("teammates"))

    members = materialize(_assign_cohorts(skewed))
    representatives = members.filter(F.col("driver_id") == F.col("cohort")).drop(
        "cohort"
    )
    cohort_entries = materialize(
        skewed.select(*LINE_UP_KEY, "driver_id").join(representatives, "driver_id")
    )
    cohort_pairs = materialize(
        build_teammate_pairs(cohort_entries, "cohort_size", tile=max_ordinary)
        .select("a", "b")
        .distinct()
    )
    cohort_edges = cohort_pairs.union(cohort_pairs.select("b", "a")).select(
        F.col("a.driver_id").alias("cohort"),
        F.col("b.driver_id").alias("other"),
        "b.cohort_size",
    )
    neighbour_counts = cohort_edges.groupBy("cohort").agg(
        F.sum("cohort_size").alias("reach")
    )
    skewed_counts = join_summary(members, neighbour_counts, "cohort", "left").select(
        "driver_id",
        (F.col("cohort_size") - 1 + F.coalesce("reach", F.lit(0))).alias("teammates"),
    )
    # A driver who is not in any skewed line-up is treated as a singleton cohort.
    cohort_lookup = members.select("driver_id", "cohort")
    extra_counts = (
        pairs.join(cohort_lookup, "driver_id", "left")
        .join(cohort_lookup.toDF("mate_id", "other"), "mate_id", "left")
        .withColumns(
            {
                "cohort": F.coalesce("cohort", "driver_id"),
                "other": F.coalesce("other", "mate_id"),
            }
        )
        .filter(F.col("cohort") != F.col("other"))
        .join(cohort_edges, ["cohort", "other"], "left_anti")
        .select("driver_id", F.lit(1).alias("teammates"))
    )
    return (
        skewed_counts.unionByName(extra_counts)
        .groupBy("driver_id")
        .agg(F.sum("teammates").alias("teammates"))
    )


def _assign_cohorts(entries: DataFrame) -> DataFrame:
    """Return each driver's ``cohort`` (the lowest driver id with the same line-ups) and its ``cohort_size``.

    Sets of line-ups are compared by the XOR of their 120-bit hashes, which avoids collecting a driver's full history.
    """
    digest = F.sha2(F.concat_ws(":", *LINE_UP_KEY), 256)
    hash_parts = (
        F.bit_xor(F.conv(F.substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16)
    )
    fingerprints = materialize(
        entries.groupBy("driver_id").agg(F.array(*hash_parts).alias("career"))
    )
    cohorts = fingerprints.groupBy("career").agg(
        F.min("driver_id").alias("cohort"), F.count("*").alias("cohort_size")
    )
    return join_summary(fingerprints, cohorts, "career").drop("career")
