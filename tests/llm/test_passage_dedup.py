"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm import frames, passage_dedup
from lapwise.llm.passage_dedup import ShardingConfig, remove_repeated_passages
from lapwise.llm.suffix_index import SuffixIndex
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of


def brute_force_dedup(texts: dict[int, str | None], window: int) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        is_removed = np.zeros(len(data), bool)
        for start, substring in enumerate(windows):
            if substring in seen_windows:
                is_removed[start : start + window] = True
        seen_windows.update(windows)
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                list(map(tuple, spans)),
                np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(0)
    source = generate_text(400, 0)
    licence = generate_text(15, 1)
    long_text = generate_text(25_000, 2)
    digits = "".join(map(str, range(100, 140)))

    def sample_excerpt() -> str:
        return source[
            (start := rng.randrange(len(source))) : start + rng.randrange(10, 220)
        ]

    texts = [
        *(
            f"{generate_text(rng.randrange(9), i)}{sample_excerpt()}{licence * (i % 2)}{sample_excerpt()}"
            for i in range(150)
        ),
        *[source] * 20,
        *[long_text, long_text[60_000:70_000] + "!" + long_text[70_000:]],
        *[
            None,
            "",
            digits[:49],
            digits[:49],
            digits[60:110],
            digits[60:110],
            digits[:25],
            digits[25:60],
        ],
        *["a" * 5000, "a" * 50, "ab" * 900, "ba" * 40],
        *["\0" * 70, "x" + "\0" * 49, "x" + "\0" * 60, "😀" * 30, "😁😀" * 30],
    ]
    return dict(enumerate(rng.sample(texts, len(texts)), -20))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=400).map(bytes),
    st.integers(1, 30),
)
def test_suffix_index_finds_first_occurrences_and_keeps_levels_sorted_and_compacted(
    text, batch_size
):
    index = SuffixIndex(np.frombuffer(text, np.uint8), 5)
    offsets = np.arange(len(text) - 4)
    actual = np.concatenate(
        [
            index.add(offsets[start : start + batch_size])
            for start in offsets[::batch_size]
        ]
    )
    assert actual.tolist() == [
        text.find(text[offset : offset + 5]) for offset in offsets
    ]
    assert sorted(np.concatenate(index.levels)) == sorted(set(actual))
    assert (np.diff([len(level).bit_length() for level in index.levels]) < 0).all()
    assert all(
        list(level) == sorted(level, key=lambda offset: text[offset:])
        for level in index.levels
    )


@pytest.mark.parametrize(
    ("window", "sharding", "hot_share"),
    [
        (50, ShardingConfig(), 0.25),
        (50, ShardingConfig(shard_suffixes=15_000, batch_suffixes=500, passes=3), 0.01),
        (
            20,
            ShardingConfig(shard_suffixes=100_000, batch_suffixes=5000, passes=1),
            0.001,
        ),
        (300, ShardingConfig(passes=1), 0.25),
    ],
)
def test_removed_spans_and_kept_bytes_match_brute_force(
    cluster_spark, monkeypatch, window, sharding, hot_share
):
    monkeypatch.setattr(passage_dedup, "_HOT_SAMPLE_RATE", 1)
    monkeypatch.setattr(passage_dedup, "_HOT_SHARE", hot_share)
    monkeypatch.setattr(frames, "MOST_PARCELS", 2)
    texts = make_edge_case_corpus()
    result_df = remove_repeated_passages(
        make_df(cluster_spark, texts.items()), window, sharding=sharding
    )
    assert rows_of(result_df) == brute_force_dedup(texts, window)


def test_dedup_skips_null_ids_and_ignores_matches_within_same_id(spark):
    text = generate_text(30, 0)
    result_df = remove_repeated_passages(
        make_df(spark, [(None, text), (1, text), (1, text), (2, text), (2, text)])
    )
    assert rows_of(result_df, "doc_id", "kept") == [
        (None, text.encode()),
        *[(1, text.encode())] * 2,
        *[(2, b"")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0
