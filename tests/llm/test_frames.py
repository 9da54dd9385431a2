"""Tests for partitioning row blocks across tasks."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapwise.llm import frames
from tests.support import rows_of


@pytest.mark.parametrize("tasks", [4, 12])
def test_blocks_are_partitioned_evenly_and_cogroup_without_extra_shuffle(
    spark, monkeypatch, capsys, tasks
):
    monkeypatch.setattr(frames, "_MOST_TASKS", tasks)
    left, right = (
        frames.group_by_block(
            spark.range(n_rows).selectExpr("id % 12 AS block"), 12, "block"
        )
        for n_rows in (24, 36)
    )
    cogrouped_df = left.cogroup(right).applyInArrow(
        lambda a, b: pa.table({"block": a["block"][:1], "rows": [len(a) + len(b)]}),
        "block int, rows long",
    )
    cogrouped_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert rows_of(cogrouped_df.withColumn("task", F.spark_partition_id())) == [
        (block, 5, block % tasks) for block in range(12)
    ]
