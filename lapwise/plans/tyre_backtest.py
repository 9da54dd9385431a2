"""Tyre degradation backtest: segment laps into stints, fit a linear model to each and compare predicted with actual times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise.dataset import TimingData
from lapwise.functions.lines import DEFAULT_PIT_LOSS_S
from lapwise.keys import DRIVE_KEY, LAP_ORDER, STINT_KEY
from lapwise.operators import backtest, stints
from lapwise.sources.parquet import Writer, write_tables
from lapwise.sources.result_store import replace_results
from lapwise.sources.workspace import cached

_LAP_COLUMNS = (
    *STINT_KEY,
    *LAP_ORDER,
    *(
        "driver_code",
        "lap_time_s",
        "compound",
        "is_pit",
        "pitstopduration",
        "nextcompound",
    ),
    *("pit_loss_est_s", "stint_lap", "fit_index", "ends_stint", "ends_drive"),
)


def backtest_races(
    spark: SparkSession,
    source: str,
    output: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
) -> DataFrame:
    """Backtest every drive in the ``source`` folder. See :func:`write_backtest`."""
    data = TimingData(spark, source)
    return write_backtest(data.clean_laps, data["races"], output, default_pit_loss_s)


def write_backtest(
    clean_laps: DataFrame,
    races: DataFrame,
    output: str,
    default_pit_loss_s: float = DEFAULT_PIT_LOSS_S,
) -> DataFrame:
    """Backtest the drives in ``clean_laps`` and return their totals, one row per drive.

    Overwrites the ``stint_summary``, ``stint_models``, ``actual_vs_predicted`` and ``backtest_totals``
    tables in ``output``. The laps are shuffled and segmented once for all four tables.
    """
    return _run_backtest(
        clean_laps, races, default_pit_loss_s, partial(write_tables, folder=output)
    )


def upsert_backtest(
    clean_laps: DataFrame,
    races: DataFrame,
    drives: DataFrame,
    output: str,
    default_pit_loss_s: float,
) -> DataFrame:
    """Backtest the given ``drives`` and upsert their results, leaving other drives unchanged.

    Writes the same tables as :func:`write_backtest`, but to a :mod:`~lapwise.sources.result_store`.
    """
    write = partial(replace_results, folder=output, scope=drives.select(*DRIVE_KEY))
    return _run_backtest(
        clean_laps.join(drives, DRIVE_KEY, "left_semi"),
        races,
        default_pit_loss_s,
        write,
    )


def _run_backtest(
    clean_laps: DataFrame, races: DataFrame, default_pit_loss_s: float, write: Writer
) -> DataFrame:
    indexed_laps = stints.index_pace_laps(
        stints.number_stints(stints.estimate_pit_losses(clean_laps))
    )
    with cached(indexed_laps.select(*_LAP_COLUMNS)) as laps, cached(
        stints.fit_stints(laps, default_pit_loss_s)
    ) as fitted_stints:
        # Write one table first to populate the caches; otherwise the other three writes would race to compute them.
        write({"stint_models": stints.stint_models(fitted_stints)})
        tables = {
            "stint_summary": stints.stint_summary(fitted_stints, races),
            "actual_vs_predicted": backtest.actual_vs_predicted(
                laps, default_pit_loss_s
            ),
            "backtest_totals": backtest.backtest_totals(fitted_stints),
        }
        return write(tables)["backtest_totals"]
