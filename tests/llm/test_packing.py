"""Tests for tokenization and sequence packing: exact round trips and sequence counts against known bounds."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.errors import DataCheckError
from lapwise.llm import tokenizing
from lapwise.llm.bin_breeding import Island, min_bins_lower_bound
from lapwise.llm.packing import EvolutionConfig, assemble_sequences, pack
from lapwise.llm.queries import TOKENIZER_FILE
from lapwise.llm.tokenizing import (
    TOKEN_DTYPE,
    WordEncoder,
    tokenize_and_split,
    load_tokenizer,
)
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    *"    \n\t\xa0\u2003'aé×я語😀.\0",
    "'s",
    "the",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer)


def generate_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill `n_bins` bins of 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer_ids(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = load_tokenizer(name)
    encoder = WordEncoder(tokenizer)
    for text in (generate_text(100, seed) for seed in range(8)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_assigns_each_item_once_within_bin_capacity(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    loads = np.bincount(island.cross(*island.found(2)), lengths)
    assert loads.min() > 0 and loads.max() <= 20
    assert (
        len(loads) >= min_bins_lower_bound(np.array(lengths), 20) >= sum(lengths) / 20
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:bin_index], load + length, *loads[bin_index + 1 :]]))
            for loads in packings
            for bin_index, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def test_zero_slack_packing_is_within_one_sequence_of_optimal(spark):
    lengths = [44, 44, 24, 24, 22, 21, 17, 17, 8, 8, 6, 6, 61, 3]
    packed_df = pack(make_df(spark, zip(lengths), "length long"), 61)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= brute_force_min_bins(lengths, 61) + 1
    )


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(40)
    greedy_bin_count = best_fit_decreasing(lengths.tolist(), 1000)
    packed_df = pack(
        make_df(spark, zip(lengths.tolist()), "length long"),
        1000,
        evolution=EvolutionConfig(generations=150),
    )
    assert (
        packed_df.select("sequence_id").distinct().count() <= 42 < greedy_bin_count - 2
    )


def test_documents_round_trip_through_packed_sequences(cluster_spark, tokenizer):
    texts = {doc_id: generate_text(doc_id * 7 % 60, doc_id) for doc_id in range(150)}
    texts |= {-1: None, -2: generate_text(20_000, 0), -3: " a" * 63, -4: " a" * 64}
    chunks_df = tokenize_and_split(
        make_df(cluster_spark, texts.items()), tokenizer, end_id=2, capacity=64
    )
    packed_df = pack(chunks_df, 64, evolution=EvolutionConfig(pool_pieces=60))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(map(len, restored.values()))
    assert len(sizes) <= sum(sizes) / 64 + 8


def test_duplicate_and_null_id_rows_are_packed_as_separate_documents(spark, tokenizer):
    packed_df = pack(
        tokenize_and_split(
            make_df(spark, [(1, "a"), (1, "a"), (None, "")]), tokenizer, 2, 8
        ),
        8,
    )
    assert rows_of(packed_df, "doc_id", "length") == [(None, 1), (1, 2), (1, 2)]
    assert [len(row.ids) for row in assemble_sequences(packed_df).collect()] == [
        5 * TOKEN_DTYPE.itemsize
    ]


def test_leaves_empty_chunks_unassigned_and_rejects_oversized_chunks(spark):
    chunks_df = make_df(
        spark, [(None, "x"), (0, "x"), (8, "x")], "length long, offset string"
    )
    actual = rows_of(pack(chunks_df, 8), "length", "offset", "key")
    assert actual == [(None, None, "mine"), (0, None, "mine"), (8, 0, "mine")]
    with pytest.raises(DataCheckError, match="length 8"):
        pack(chunks_df, 7)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(tokenize_and_split(make_df(spark, []), tokenizer, 2, 8), 8).count() == 0
