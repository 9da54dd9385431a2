"""Test that streaming results are independent of message order, batching, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapwise.dataset import TimingData
from lapwise.streaming import views
from lapwise.streaming.job import LiveJob, read_feed
from tests.odd_data import START_TIME
from tests.support import assert_tables_equal, run_reference_query, rows_of, table

VIEWS = "current_laps leaderboard stint_models pit_losses plan_deviation pace_windows running_spells".split()


def stop(*args):
    raise RuntimeError("stopped by the test")


def stream_with_a_stop(spark, source: str, name: str, folder: Path) -> LiveJob:
    """Stream the shuffled feed from overlapping files, fail the second batch before its last table write, and restart."""
    view_args = (
        [TimingData(spark, source)["stint_plans"]] if name == "plan_deviation" else []
    )
    view = getattr(views, name)(*view_args)
    messages = pq.read_table(f"{source}/lap_feed.parquet")
    chunk_size = messages.num_rows // 3
    (folder / "feed").mkdir()

    def write_chunk_and_create_job(index: int) -> LiveJob:
        pq.write_table(
            messages.slice(index * chunk_size, chunk_size + 20),
            folder / "feed" / f"{index}.parquet",
        )
        return LiveJob(spark, view, folder / "live")

    write_chunk_and_create_job(0).catch_up(read_feed(spark, folder / "feed"))
    failing_job = write_chunk_and_create_job(1)
    [failing_job.ledger, *failing_job.tables][-1].replace = stop
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(read_feed(spark, folder / "feed"))
    restarted_job = write_chunk_and_create_job(2)
    restarted_job.catch_up(read_feed(spark, folder / "feed", files_per_batch=1))
    return restarted_job


@pytest.fixture(scope="module")
def jobs(spark, odd_folder, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                stream_with_a_stop,
                spark,
                odd_folder,
                name,
                tmp_path_factory.mktemp(name),
            )
            for name in VIEWS
        }


@pytest.mark.parametrize("name", VIEWS)
def test_restarted_stream_matches_batch_reference(spark, jobs, odd_folder, name):
    job = jobs[name].result()
    assert_tables_equal(job.result(), run_reference_query(odd_folder, f"stream_{name}"))
    null_key_df = (
        TimingData(spark, odd_folder)["lap_feed"]
        .filter("race_id + driver_id + lapno IS NULL")
        .distinct()
    )
    assert_tables_equal(job.quarantine.read(), null_key_df)


def make_feed_batch(spark, *messages: dict):
    defaults = {
        "race_id": 1,
        "driver_id": 1,
        "laptime_ms": 90_000,
        "withdrawn": False,
        "received_at": START_TIME,
    }
    return table(spark, "lap_feed", [defaults | message for message in messages])


def test_late_correction_merges_stints_and_withdrawal_deletes_them(spark, tmp_path):
    job = LiveJob(spark, views.stint_models(), tmp_path)
    job.apply(
        make_feed_batch(
            spark,
            {"msg_id": 1, "lapno": 1, "pitstopduration": 21.0},
            {"msg_id": 2, "lapno": 2},
        )
    )
    assert rows_of(job.result(), "stint_no", "total_laps") == [(1, 1), (2, 1)]
    job.apply(make_feed_batch(spark, {"msg_id": 4, "lapno": 1}))
    assert rows_of(job.result(), "stint_no", "total_laps") == [(1, 2)]
    job.apply(
        make_feed_batch(
            spark,
            *(
                {"msg_id": 5 + lapno, "lapno": lapno, "withdrawn": True}
                for lapno in (1, 2)
            ),
        )
    )
    job.apply(make_feed_batch(spark, {"msg_id": 3, "lapno": 1}))
    assert job.result().isEmpty()


def test_late_crossing_merges_two_session_windows(spark, tmp_path):
    def make_crossing(minute: int) -> dict:
        return {"msg_id": minute, "crossed_at": START_TIME + timedelta(minutes=minute)}

    job = LiveJob(spark, views.running_spells(), tmp_path)
    job.apply(make_feed_batch(spark, make_crossing(0), make_crossing(10)))
    assert rows_of(job.result(), "crossings") == [(1,), (1,)]
    job.apply(make_feed_batch(spark, make_crossing(5)))
    assert rows_of(job.result(), "crossings") == [(3,)]
