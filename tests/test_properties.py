"""Property-based tests for stint model invariants."""

import pandas as pd
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pytest import approx

from lapwise.keys import DRIVE_KEY
from lapwise.operators import backtest, scoring
from tests.support import assert_tables_equal, make_drive_laps, make_timing_data

laps = st.tuples(
    st.sampled_from([None, 0, 88.5, 90, 90.25, 93, 93.25, 1800]),
    st.sampled_from(["A3", "A3", "A3", "A4", None]),
    st.sampled_from([5, 5, 5, 6, 1, None]),
    st.sampled_from([None, None, None, 0.0, 21.5]),
)
fields = st.lists(st.lists(laps, min_size=1, max_size=12), min_size=20, max_size=30)
# Each example runs a Spark job over many drives, so a few examples give enough coverage.
property_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def stored(traces: list[list[tuple]], race_id: int = 1) -> list[dict]:
    drives = enumerate([[(90,)], *traces])
    return [
        lap
        for driver_id, trace in drives
        for lap in make_drive_laps(*trace, race_id=race_id, driver_id=driver_id)
    ]


@property_settings
@given(fields)
def test_stints_partition_laps_and_prediction_methods_agree(spark, traces):
    data = make_timing_data(spark, stored(traces))
    comparison = backtest.actual_vs_predicted(data.indexed_laps).toArrow()
    predictions_df = scoring.predict_laps(data.fitted_stints)
    assert comparison.num_rows == data.clean_laps.count()
    assert_tables_equal(predictions_df, comparison.select(predictions_df.columns))

    totals = data.backtest_totals.toPandas().set_index(DRIVE_KEY)
    for key, trace in comparison.to_pandas().sort_values("lap").groupby(DRIVE_KEY):
        assert trace.stint_no.is_monotonic_increasing
        assert list(pd.unique(trace.stint_no)) == list(range(1, totals.stints[key] + 1))
        assert (len(trace), trace.pred_race_time_s.iloc[-1]) == approx(
            (totals.laps[key], totals.pred_total_s[key])
        )


@property_settings
@given(fields)
def test_backtest_is_invariant_to_row_order_partitioning_and_other_races(
    spark, cluster_spark, traces
):
    single_race_df = make_timing_data(spark, stored(traces)).backtest_totals
    multi_race_df = make_timing_data(
        cluster_spark, (stored(traces) + stored(traces[::-1], race_id=2))[::-1]
    ).backtest_totals
    assert_tables_equal(multi_race_df.where("race_id = 1"), single_race_df)
