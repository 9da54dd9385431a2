"""Tests for the Jaccard similarity join against a brute-force comparison of Python sets."""

import random
import re
import string
from fractions import Fraction

import numpy as np
import pytest

from lapwise.llm import frames, jaccard_join
from lapwise.llm.incidence import overlap_counts
from lapwise.llm.jaccard_join import (
    BlockSizes,
    drop_similar_documents,
    similar_documents,
)
from tests.llm.corpus import reference_components, make_df, generate_text, words
from tests.support import rows_of

TINY_BLOCKS = BlockSizes(
    transposed_entries=15_000,
    multiplied_entries=20_000,
    multiplied_rows=16,
    hot_column_rows=20,
)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(0)

    def apply_random_edits(original: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"{word}{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(original)
        )

    vocabulary = [f"w{i}" for i in range(300)]
    boilerplate = generate_text(40, 99)
    texts = [
        *(apply_random_edits(words(120, 1), rng.randrange(5)) for _ in range(70)),
        *(apply_random_edits(words(20_000, 2), n_edits) for n_edits in (0, 100, 900)),
        *(
            f"{generate_text(rng.randrange(30), seed)}\n{boilerplate}"
            for seed in range(40)
        ),
        *(" ".join(vocabulary[start : start + 100]) for start in range(0, 40, 4)),
        *(
            " ".join(vocabulary[200 : 200 + count])
            for count in (9, 10, 11, 12, 14, 20, 22)
        ),
        *[
            None,
            None,
            "",
            " \t\r\n",
            "one",
            "ONE ",
            "one two",
            "one\x0btwo",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ],
        *["la la la", "la la la la la la la"],
    ]
    return dict(enumerate(rng.sample(texts, len(texts)), -10))


@pytest.mark.parametrize("density", [0.002, 0.05, 0.6])
def test_sparse_product_matches_dense_product(density):
    rng = np.random.default_rng(0)
    left, right = (rng.random((n_rows, 2500)) < density for n_rows in (70, 90))
    product = overlap_counts(
        *((np.nonzero(block)[1], block.sum(axis=1)) for block in (left, right))
    )
    assert (product == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(
    ("size", "threshold", "sizes"),
    [(3, "0.9", TINY_BLOCKS), (5, "0.8", BlockSizes()), (1, "0.5", TINY_BLOCKS)],
)
def test_components_and_link_counts_match_brute_force(
    cluster_spark, monkeypatch, size, threshold, sizes
):
    monkeypatch.setattr(frames, "MOST_PARCELS", 2)
    texts = make_edge_case_corpus()
    shingles = {doc_id: extract_shingles(text, size) for doc_id, text in texts.items()}

    def are_similar(a: set, b: set) -> bool:
        return bool(a) and (overlap := len(a & b)) >= Fraction(threshold) * (
            len(a) + len(b) - overlap
        )

    neighbours = {
        i: [j for j in shingles if j != i and are_similar(shingles[i], shingles[j])]
        for i in shingles
    }
    roots = reference_components(neighbours)
    documents_df = make_df(
        cluster_spark, [*texts.items(), (5, texts[5]), (None, "one")]
    )
    result_df = similar_documents(
        documents_df, size, float(threshold), sizes=sizes, count_links=True
    )
    assert rows_of(result_df) == [
        (doc_id, len(shingles[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in texts
    ]
    if sizes == TINY_BLOCKS:
        components_df = similar_documents(
            documents_df, size, float(threshold), sizes=sizes
        )
        assert rows_of(components_df) == [
            (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts
        ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def in_groups_spy(df, *args):
        row_counts.append(df.count())
        return frames.in_groups(df, *args)

    original, row_counts = words(200, 0), []
    variants = [
        (i, " ".join([*original[: i % 200], f"v{i}", *original[i % 200 + 1 :]]))
        for i in range(4000)
    ]
    monkeypatch.setattr(jaccard_join, "in_groups", in_groups_spy)
    result_df = similar_documents(
        make_df(spark, variants), 3, 0.9, sizes=BlockSizes(multiplied_rows=100)
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 4000)] and sum(
        row_counts
    ) < 1.5 * len(variants)


def test_variants_below_threshold_do_not_cause_quadratic_comparisons(
    spark, monkeypatch
):
    def in_groups_spy(df, *args):
        row_counts.append(df.count())
        return frames.in_groups(df, *args)

    def make_variant(doc_id: int) -> str:
        positions = range(5 + doc_id % 150, 200, 6)[: 6 if doc_id % 2 else 1]
        return " ".join(
            f"v{doc_id}" if doc_id and i in positions else word
            for i, word in enumerate(original)
        )

    original, row_counts = words(200, 0), []
    monkeypatch.setattr(jaccard_join, "in_groups", in_groups_spy)
    variants_df = make_df(
        spark, [(doc_id, make_variant(doc_id)) for doc_id in range(2000)]
    )
    result_df = similar_documents(
        variants_df, 5, 0.8, sizes=BlockSizes(multiplied_rows=100)
    )
    assert rows_of(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(2000)
    ]
    leader_pass_rows, pairwise_pass_rows = row_counts
    assert leader_pass_rows < 2100 and pairwise_pass_rows == 0


def test_partial_fingerprint_collisions_do_not_merge_distinct_sets(spark, monkeypatch):
    fingerprints = jaccard_join.fingerprints
    monkeypatch.setattr(
        jaccard_join,
        "fingerprints",
        lambda *args: (fingerprints(*args)[0] % 16, fingerprints(*args)[1]),
    )
    result_df = similar_documents(
        make_df(
            spark,
            [(i, generate_text(50, i % 20) + " more" * (i > 39)) for i in range(60)],
        )
    )
    assert rows_of(result_df, "doc_id", "component_id") == [
        (i, i % 20) for i in range(60)
    ]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(200, 0)
    documents_df = make_df(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, None),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_similar_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns and rows_of(
        deduplicated_df, "doc_id"
    ) == [(None,), (2,), (4,), (5,)]


@pytest.mark.parametrize("filter_words", [1, 8, 1 << 20])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    cluster_spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "_MOST_FILTER_WORDS", filter_words)
    documents_df = make_df(
        cluster_spark, [(doc_id, "") for doc_id in (None, *range(-500, 500))]
    )
    filtered_df = frames.anti_join_ids(
        documents_df, documents_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert rows_of(filtered_df, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id in range(-500, 500) if doc_id % 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(make_df(spark, [])).count() == 0
