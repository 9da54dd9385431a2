"""Read and write race parameters as nested JSON, one document per race, for simulators outside Spark.

Each document is standard JSON, with the race fields on the first line followed by one line per driver. Even a very
large race can therefore be written as a stream of rows and read in parallel, without having to fit in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.scaling.joins import join_summary
from lapwise.sources import race_folders
from lapwise.sources.workspace import materialize

# The race-level fields that precede the drivers array, and the per-driver fields, in file order.
RACE_FIELDS = {
    "race_id": "bigint",
    "location": "string",
    "nolapsplanned": "bigint",
    "tracklength": "double",
    "periods": "array<struct<start_s: double, end_s: double, types: string>>",
}
DRIVER_FIELDS = {
    "driver_id": "bigint",
    "team": "string",
    "gridposition": "bigint",
    "best_quali_s": "double",
    "accident_rate": "double",
    "failure_rate": "double",
    "stints": (
        "array<struct<compound: string, total_laps: bigint, base_pace: double, deg_rate: double, pit_loss: double>>"
    ),
}

_OPENING = ',"drivers":['
_CLOSING = "]}"
_INDENT = " "
# Only the CSV writer supports a custom file extension. JSON has no raw control characters, so nothing gets quoted.
_RAW_LINE_OPTIONS = {
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "ignoreLeadingWhiteSpace": False,
    "extension": "json",
}


def write_documents(races: DataFrame, drivers: DataFrame, folder: str) -> None:
    """Write one file per race to ``race_id=<id>``, overwriting only the partitions of ``races``.

    ``races`` must have the ``RACE_FIELDS`` columns, and ``drivers`` the ``DRIVER_FIELDS`` columns plus ``race_id``.
    """
    race_lines = races.select(
        "race_id",
        F.regexp_replace(_to_json(RACE_FIELDS), r"\}\z", _OPENING).alias("line"),
    )
    driver_lines = drivers.select(
        "race_id",
        "driver_id",
        F.concat(F.lit(_INDENT), _to_json(DRIVER_FIELDS)).alias("line"),
    )
    is_last = F.lead(F.lit(False), 1, True).over(
        Window.partitionBy("race_id").orderBy("driver_id")
    )
    suffix = (
        F.when(is_last, _CLOSING)
        .when(F.col("driver_id").isNotNull(), ",")
        .otherwise("")
    )
    lines = (
        race_lines.unionByName(driver_lines, allowMissingColumns=True)
        .repartition(
            int(races.sparkSession.conf.get("spark.sql.shuffle.partitions")), "race_id"
        )
        .withColumn("line", F.concat("line", suffix))
        .sortWithinPartitions("race_id", "driver_id")
        .select("race_id", "line")
    )
    if race_folders.can_write_directly(races.sparkSession, folder):
        folder_names = races.select(
            "race_id", F.concat(F.lit("race_id="), "race_id").alias("name")
        )
        race_folders.write_race_files(lines, folder_names, folder, "json")
    else:
        writer = lines.write.mode("overwrite").partitionBy("race_id")
        writer.options(**_RAW_LINE_OPTIONS, partitionOverwriteMode="dynamic").csv(
            str(folder)
        )


def read_races(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``RACE_FIELDS`` of each document."""
    return _parse_races(_read_lines(spark, folder))


def read_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per driver per race, with both driver and race fields. Malformed lines raise an error."""
    # Opening many small files dominates the read time, so materialize once for both the race and driver lines.
    lines = materialize(_read_lines(spark, folder))
    driver_json = F.regexp_replace("line", r"(,|\]\})\z", "")
    driver_lines = lines.filter(F.col("line").startswith(_INDENT))
    drivers = driver_lines.select(
        "race_id", F.inline(F.array(_from_json(driver_json, DRIVER_FIELDS)))
    )
    return join_summary(drivers, _parse_races(lines), "race_id")


def _parse_races(lines: DataFrame) -> DataFrame:
    race_json = F.regexp_replace("line", r"\[\z", f"[{_CLOSING}")
    return lines.filter(~F.col("line").startswith(_INDENT)).select(
        F.inline(F.array(_from_json(race_json, RACE_FIELDS)))
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    with race_folders.batched_listing(spark):
        return (
            spark.read.schema("line string, race_id bigint")
            .options(**_RAW_LINE_OPTIONS)
            .csv(str(folder))
        )


def _to_json(fields: dict[str, str]) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _from_json(text: Column, fields: dict[str, str]) -> Column:
    return F.from_json(
        text, ", ".join(map(" ".join, fields.items())), {"mode": "FAILFAST"}
    )
