"""Tests for incremental passage deduplication using a persistent index."""

from itertools import pairwise

import pandas as pd
import pytest

from lapwise.errors import ConfigurationError, DataCheckError
from lapwise.llm import passage_dedup, queries
from lapwise.llm.passage_dedup import ShardingConfig
from lapwise.llm.passage_index import PassageIndex
from lapwise.sources import files
from tests.llm.corpus import make_df, generate_text
from tests.llm.test_passage_dedup import brute_force_dedup, make_edge_case_corpus
from tests.support import assert_tables_equal, rows_of, sample_folder


def test_incremental_dedup_matches_brute_force_across_shard_splits_and_compaction(
    cluster_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "_HOT_SAMPLE_RATE", 1)
    monkeypatch.setattr(passage_dedup, "_HOT_SHARE", 0.002)
    texts = make_edge_case_corpus()
    actual = []
    level_history = []
    for start, end in pairwise([0, 40, 42, 150, 152, len(texts)]):
        index = PassageIndex(
            cluster_spark,
            tmp_path,
            sharding=ShardingConfig(shard_suffixes=40_000, batch_suffixes=5000),
        )
        actual += rows_of(
            index.add(make_df(cluster_spark, list(texts.items())[start:end]))
        )
        level_history.append(index.levels)
    assert actual == brute_force_dedup(texts, 50) and index._state["hot_anchors"]
    assert all(
        a.size.bit_length() > b.size.bit_length()
        for levels in level_history
        for a, b in pairwise(levels)
    )
    assert (
        max(map(len, level_history)) > 1
        and level_history[0][0] not in level_history[-1]
    )
    assert level_history[0][-1].shards < level_history[-1][-1].shards


def test_small_batch_does_not_rewrite_large_level_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    index = PassageIndex(spark, tmp_path)
    text = generate_text(30, 0)
    index.add(make_df(spark, [(1, f"{generate_text(5000, 1)} {text}")]))
    (level_file,) = (tmp_path / index.levels[0].name).iterdir()
    original_mtime = level_file.stat().st_mtime_ns
    batch_df = make_df(spark, [(None, text), (2, text), (3, text[::-1]), (4, None)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "publish_text", None)
        index.add(batch_df)
    assert len(PassageIndex(spark, tmp_path).levels) == 1

    expected = [(None, text.encode()), (2, b""), (3, text[::-1].encode()), (4, b"")]
    assert [rows_of(index.add(batch_df), "doc_id", "kept") for _ in range(2)] == [
        expected
    ] * 2
    assert index.add(make_df(spark, [])).count() == 0
    assert (
        index.levels[0].name == level_file.parent.name
        and level_file.stat().st_mtime_ns == original_mtime
    )
    with pytest.raises(DataCheckError, match="has reached 4"):
        index.add(make_df(spark, [(0, text)]))
    with pytest.raises(ConfigurationError):
        PassageIndex(spark, tmp_path, min_bytes=60)


def test_levels_are_compact_deduplicated_and_deleted_only_by_their_writer(
    spark, tmp_path
):
    def get_level_sizes() -> dict[str, int]:
        level_dirs = (path for path in tmp_path.iterdir() if path.name != "versions")
        return {
            level_dir.name: sum(file.stat().st_size for file in level_dir.iterdir())
            for level_dir in level_dirs
        }

    text = generate_text(20_000, 3)
    PassageIndex(spark, tmp_path).add(make_df(spark, [(1, text)]))
    ((other_writer_level, size),) = get_level_sizes().items()
    index = PassageIndex(spark, tmp_path)
    result_dfs = [
        index.add(make_df(spark, [(doc_id, text) for doc_id in doc_ids]))
        for doc_ids in ([2], [3, 4])
    ]
    (level,) = index.levels
    assert get_level_sizes().keys() == {
        other_writer_level,
        level.name,
    } and get_level_sizes()[level.name] == size < 2.5 * len(text.encode())
    assert [rows_of(df, "kept") for df in result_dfs] == [[(b"",)], [(b"",)] * 2]


def test_incremental_dedup_matches_full_dedup_on_sample_documents(spark):
    folder = sample_folder("sf0.01")
    incremental_result = queries.repeated_passages_by_batch(spark, folder).toArrow()
    documents = pd.read_parquet(f"{folder}/documents.parquet")
    expected = brute_force_dedup(dict(zip(documents.doc_id, documents.text)), 50)
    assert incremental_result.sort_by("doc_id")["n_removed"].to_pylist() == [
        size - len(kept_bytes) for _, size, _, kept_bytes in expected
    ]
    assert_tables_equal(queries.repeated_passages(spark, folder), incremental_result)
