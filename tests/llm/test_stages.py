"""Tests for each pipeline stage in isolation on edge-case rows. All texts are synthetic and the credential is fake."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from lapwise.llm.queries import TOKENIZER_FILE
from lapwise.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_df,
    generate_text,
)
from tests.llm.test_language_id import (
    LABELLED_SCHEMA,
    SYLLABLES,
    make_labelled_examples,
)
from tests.support import rows_of

LONG = generate_text(60_000, 0, SYLLABLES["sa"])
TWICE = generate_text(80, 1, SYLLABLES["sb"])
MIXED_LANGUAGE_TEXT = " ".join(
    generate_text(100, 2, syllables) for syllables in SYLLABLES.values()
)
TEXTS = [
    (1, None),
    (2, ""),
    (3, f"{LONG} token=made-up-1"),
    (4, TWICE),
    (4, TWICE),
    (5, TWICE),
    (6, MIXED_LANGUAGE_TEXT),
]
EDGE_CASE_ROWS = [
    (doc_id, text, None, None, None) for doc_id, text in [(None, TWICE), *TEXTS]
]


def apply(stage, spark, folder, rows: list[tuple] = EDGE_CASE_ROWS) -> DataFrame:
    """Run a stage and return its output, asserting that the schema and passthrough column values are unchanged."""
    input_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    result_df = stage(spark, input_df, str(folder))
    assert result_df.dtypes == input_df.dtypes and rows_of(
        result_df.select(*CONFLICTING_COLUMNS).distinct()
    ) == [("mine",) * len(CONFLICTING_COLUMNS)]
    return result_df


def test_language_filter_trains_on_samples_for_unlabelled_corpus_and_drops_mixed_texts(
    spark, tmp_path
):
    make_df(spark, make_labelled_examples(0, 400), LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/language_samples.parquet"
    )
    filtered_df = apply(corpus_pipeline.keep_known_languages, spark, tmp_path)
    assert rows_of(filtered_df, "doc_id") == [(None,), (3,), (4,), (4,), (5,)]


def test_language_filter_without_labels_keeps_all_texts_containing_letters(
    spark, tmp_path, caplog
):
    filtered_df = apply(corpus_pipeline.keep_known_languages, spark, tmp_path)
    assert (
        rows_of(filtered_df, "doc_id") == [(None,), (3,), (4,), (4,), (5,), (6,)]
        and "no labelled text" in caplog.text
    )


def test_dedup_removes_duplicates_and_keeps_null_and_empty_texts(spark, tmp_path):
    deduplicated_df = apply(corpus_pipeline.drop_near_duplicates, spark, tmp_path)
    assert rows_of(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (3,), (4,), (6,)]


def test_redaction_changes_only_secret_at_end_of_long_text(spark, tmp_path):
    expected = [
        (doc_id, text and text.replace("made-up-1", "<redacted>"))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual = rows_of(
        apply(corpus_pipeline.redact_secrets, spark, tmp_path),
        "doc_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]


def test_mixing_upsamples_small_source_of_edge_case_rows(spark, tmp_path):
    small_source_rows = [
        (doc_id, text, None, "src0", None) for doc_id, text in TEXTS if doc_id != 3
    ]
    mixed_df = apply(
        corpus_pipeline.mix_sources,
        spark,
        tmp_path,
        [*small_source_rows, (3, LONG, None, None, None)],
    )
    counts = Counter(rows_of(mixed_df.drop(*CONFLICTING_COLUMNS)))
    assert (
        min(counts[row] for row in small_source_rows) > 10
        and counts[small_source_rows[2]] % 2 == 0
    )


def test_packing_preserves_token_counts_of_edge_case_rows(spark, tmp_path):
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    expected_counts = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA), str(tmp_path)
    )
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected_counts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tmp_path, name, stage):
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), str(tmp_path)).count() == 0
