"""Tests for inverse-CDF Poisson replication against the expected distribution."""

import math

import numpy as np
import pytest
from pytest import approx

from lapwise.llm.mixing import poisson_cdf, compute_repetition_rates, replicate
from tests.llm.corpus import CONFLICTING_COLUMNS, make_df
from tests.support import rows_of

DOCUMENT_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("rate", [1e-9, 0.3, 7, 5000])
def test_cdf_table_matches_poisson_distribution(rate):
    min_count, cdf = poisson_cdf(rate)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(min_count + len(cdf))
    ]
    assert cdf == approx(np.cumsum(pmf)[min_count:], abs=1e-9)


def test_mix_matches_source_weights_and_shuffles_independently_of_partitioning(
    spark, cluster_spark
):
    sources = ["web"] * 12 + ["books"] * 2 + [None, "unwanted"]
    rows = [
        (doc_id, "x" * (doc_id % 7), sources[doc_id % 16]) for doc_id in range(16_000)
    ]
    weights = {"web": 2, "books": 5, None: 3, "absent": 9}

    def mix(session, n_partitions: int, seed: int = 0):
        documents_df = make_df(session, rows, DOCUMENT_SOURCE_SCHEMA).repartition(
            n_partitions
        )
        return (
            replicate(
                documents_df,
                compute_repetition_rates(documents_df, weights, epochs=2),
                seed,
            )
            .drop(*CONFLICTING_COLUMNS)
            .toPandas()
        )

    mixed_pdf = mix(cluster_spark, 5)
    sizes = (
        (mixed_pdf.text.str.len() + 1).groupby(mixed_pdf.source.fillna("none")).sum()
    )
    assert (sizes / (2 * 4 * 16_000)).to_dict() == approx(
        {"web": 0.2, "books": 0.5, "none": 0.3}, abs=0.015
    )
    counts = mixed_pdf.doc_id.value_counts().reindex(
        [doc_id for doc_id, _, source in rows if source == "books"], fill_value=0
    )
    assert (counts.mean(), counts.var()) == approx((8, 8), rel=0.1)
    assert (
        mixed_pdf.groupby("doc_id")["copy"].max() + 1
        == mixed_pdf.groupby("doc_id")["copy"].nunique()
    ).all()
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and (mixed_pdf.doc_id.diff() == 0).mean() < 0.005
    )
    assert mixed_pdf.equals(mix(spark, 1)) and not mixed_pdf.equals(
        mix(spark, 1, seed=1)
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(spark):
    documents_df = make_df(
        spark,
        [(1, "x" * 89, "large"), (2, "x" * 8, "small"), (3, None, "small")],
        DOCUMENT_SOURCE_SCHEMA,
    )
    rates = rows_of(compute_repetition_rates(documents_df))
    assert rates == [
        ("large", 90, approx(0.75), approx(75 / 90)),
        ("small", 10, approx(0.25), approx(2.5)),
    ]


def test_replicates_edge_case_rows_intact_at_high_rates(spark):
    documents_df = make_df(
        spark,
        [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 1_000_000, "b")],
        DOCUMENT_SOURCE_SCHEMA,
    )
    rates_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1e4), ('a', 30d), ('b', 20d) AS rates(source, rate)"
    )
    mixed_df = replicate(
        documents_df.selectExpr("*", "'mine' AS copy"), rates_df, numbered=False
    )
    assert mixed_df.columns == [*documents_df.columns, "copy"]
    assert rows_of(mixed_df.select("copy", *CONFLICTING_COLUMNS).distinct()) == [
        ("mine",) * (len(CONFLICTING_COLUMNS) + 1)
    ]
    counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert (
        counts[None] == approx(10_000, rel=0.05)
        and counts[1] % 2 == 0
        and counts[2] > 5
    )


def test_empty_input_returns_no_rows_and_negative_weights_are_rejected(spark):
    documents_df = make_df(spark, [], DOCUMENT_SOURCE_SCHEMA)
    assert (
        replicate(documents_df, compute_repetition_rates(documents_df)).collect() == []
    )
    with pytest.raises(ValueError):
        compute_repetition_rates(documents_df, {"a": -1})
