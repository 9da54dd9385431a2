"""Tests for ranked lexical search against brute-force scoring. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.errors import MissingInputError
from lapwise.llm import lexical_search
from lapwise.llm.best_positions import ImpactLists
from lapwise.llm.lexical_search import build_index, load_index, save_index, search
from lapwise.llm.words import tokenize_words
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of

QUERY_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_search(documents: list[tuple], queries: dict, k: int) -> set[tuple]:
    bags = [
        (doc_id, Counter(terms))
        for doc_id, text in documents
        if doc_id is not None and (terms := extract_terms(text))
    ]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)

    def score(bag: Counter, query_terms: Counter) -> int:
        length_norm = 75 + 25 * bag.total() * len(bags) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in bag
        }
        return sum(
            query_terms[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + 12 * length_norm))
            for term, tf in bag.items()
        )

    results = set()
    for item_id, text in queries.items():
        query_terms = Counter(extract_terms(text))
        ranked = sorted((-score(bag, query_terms), doc_id) for doc_id, bag in bags)[:k]
        results |= {
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        }
    return results


def make_impact_lists(matrix: np.ndarray) -> ImpactLists:
    term_indices, doc_indices = np.nonzero(matrix)
    return ImpactLists(
        np.bincount(term_indices, minlength=len(matrix)),
        doc_indices,
        matrix[term_indices, doc_indices],
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aZ9 _\0\nÉ😀@[`{")), max_size=5))
def test_tokenization_matches_reference_regex(texts):
    words = tokenize_words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(extract_terms(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word.encode() for t in texts for word in extract_terms(t)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 60),
    st.integers(1, 8),
    st.integers(1, 3),
)
def test_top_k_is_exact_with_many_ties(seed, n_terms, n_documents, k, first_step):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-2, 4, (n_terms, n_documents)).clip(0)
    weights = rng.integers(1, 3, n_terms)
    scores = weights @ matrix
    expected = [
        doc_index
        for doc_index in np.argsort(-scores, kind="stable")[:k]
        if scores[doc_index]
    ]
    top_k = make_impact_lists(matrix).top(np.arange(n_terms), weights, k, first_step)
    assert (top_k.places.tolist(), top_k.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 8), st.integers(1, 16))
def test_min_score_filters_top_k_without_scoring_more_documents(seed, k, min_score):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-2, 4, (4, 50)).clip(0)
    weights = rng.integers(1, 3, 4)
    baseline, pruned = (
        make_impact_lists(matrix).top(np.arange(4), weights, k, 1, cutoff)
        for cutoff in (1, min_score)
    )
    assert (
        pruned.places.tolist() == baseline.places[baseline.scores >= min_score].tolist()
        and pruned.scored <= baseline.scored
    )


def test_later_rounds_prune_candidates_and_preserve_ties_among_duplicates(
    spark, monkeypatch
):
    def merge_spy(candidates_df, n_lists, k):
        row_counts.append(candidates_df.count())
        return original_merge(candidates_df, n_lists, k)

    original_merge = lexical_search._merge
    row_counts = []
    monkeypatch.setattr(lexical_search, "_merge", merge_spy)
    documents = [
        (i * 37 % 3001, generate_text(20, i if i % 3 else 0)) for i in range(3000)
    ]
    queries = {item_id: generate_text(20, item_id or 0) for item_id in (None, 1, 2)}
    index = build_index(make_df(spark, documents), shard_bytes=1000)
    actual = rows_of(
        search(index, make_df(spark, list(queries.items()), QUERY_SCHEMA), k=3)
    )
    assert len(actual) == 9 and set(actual) == brute_force_search(documents, queries, 3)
    assert len(row_counts) == 3 and sum(row_counts) < 0.1 * len(actual) * index.n_shards


def test_best_position_bound_terminates_earlier_than_last_read_bound():
    # The list heads sum to 300. Scoring those three documents covers the first three positions of every list.
    matrix = np.hstack(
        [[[100, 90, 80], [80, 100, 90], [90, 80, 100]], np.full((3, 1000), 70)]
    )
    top_k = make_impact_lists(matrix).top(
        np.arange(3), np.ones(3, np.int64), k=1, first_step=1
    )
    assert (top_k.places.tolist(), top_k.scores.tolist(), top_k.scored) == (
        [0],
        [270],
        3,
    )


def test_search_continues_when_threshold_equals_kth_score():
    matrix = np.array([[2, 2, 3, 1, 0], [0, 2, 1, 3, 0], [0, 0, 0, 0, 4]])
    assert make_impact_lists(matrix).top(
        np.arange(3), np.ones(3, np.int64), k=1, first_step=1
    ).places.tolist() == [1]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms", "merged"), [(1 << 24, 10**6, 4096), (3000, 2500, 3)]
)
def test_rankings_match_brute_force_on_edge_cases(
    cluster_spark, monkeypatch, shard_bytes, block_terms, merged
):
    monkeypatch.setattr(lexical_search, "_MERGED_AT_ONCE", merged)
    documents = [
        (i * 37 % 211 - 50, f"common {generate_text(5 + i % 60, i if i % 3 else 0)}")
        for i in range(200)
    ]
    documents += [
        (900, None),
        (901, ""),
        (902, "?!"),
        (None, "orphan"),
        (903, "É_é Mixed-CASE 42"),
        *documents[:2],
    ]
    documents += [(904, f"{generate_text(70_000, 1)} {'echo ' * 70_000} needle")]
    queries = {item_id: generate_text(12, item_id) for item_id in range(6)}
    queries |= {
        10: "needle NEEDLE echo",
        11: "common",
        12: "É case",
        13: None,
        14: "",
        15: "orphan unknown",
    }
    queries |= {None: "42 common", 16: generate_text(9000, 2)}
    index = build_index(make_df(cluster_spark, documents), shard_bytes=shard_bytes)
    queries_df = make_df(
        cluster_spark,
        [*queries.items(), (0, queries[0]), (17, "needle"), (17, "42")],
        QUERY_SCHEMA,
    )
    actual = rows_of(search(index, queries_df, k=7, block_terms=block_terms))
    assert len(actual) == len(set(actual)) and set(actual) == brute_force_search(
        documents, queries | {17: "needle 42"}, 7
    )


def test_splits_shard_with_too_many_short_documents(spark):
    documents_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id = 69999, 'b', 'a') AS text"
    )
    index = build_index(documents_df)
    result_df = search(
        index, make_df(spark, [("both", "a b")], "item_id string, text string")
    )
    assert index.n_shards == 2 and rows_of(result_df, "item_id", "doc_id") == [
        ("both", 69_999)
    ]


def test_writes_one_row_group_per_large_shard_to_bound_reader_memory(spark):
    documents_df = spark.range(120_000, numPartitions=1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    index = build_index(documents_df, shard_bytes=64 * 40_000)
    (path,) = index.shards.inputFiles()
    assert pq.read_metadata(path).num_row_groups == index.n_shards == 3


def test_empty_corpus_or_queries_return_no_rows(spark):
    for documents, queries in [
        ([], [(1, "word")]),
        ([(1, None)], [(1, "word")]),
        ([(1, "word")], []),
    ]:
        assert (
            search(
                build_index(make_df(spark, documents)),
                make_df(spark, queries, QUERY_SCHEMA),
            ).collect()
            == []
        )


def test_load_index_merges_saved_batches_and_rejects_incomplete_writes(spark, tmp_path):
    documents = [(i, generate_text(10 + 3 * i, i % 25)) for i in range(40)]
    queries = {1: generate_text(8, 3), 2: generate_text(30, 99)}
    batches = {
        tmp_path / "old": documents[:30],
        tmp_path / "empty": [],
        tmp_path / "new": documents[30:],
    }
    for path, batch in batches.items():
        save_index(build_index(make_df(spark, batch)), path)
    result_df = search(
        load_index(spark, *batches, tmp_path / "old"),
        make_df(spark, list(queries.items()), QUERY_SCHEMA),
        k=12,
    )
    assert set(rows_of(result_df)) == brute_force_search(documents, queries, 12)

    build_index(make_df(spark, documents)).shards.write.parquet(
        str(tmp_path / "stopped")
    )
    with pytest.raises(MissingInputError, match="stopped"):
        load_index(spark, tmp_path / "old", tmp_path / "stopped")
